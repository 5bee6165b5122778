"""Compare a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["datasets", "class_lists", "profiles", "matrix_text", "arff_text", "sparse_cells",
          "model_states", "lineitem", "embeddings"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, folder: str, sql: str, key: list[str], rel=1e-9, abs_=1e-9):
    """Assert equal row sets (matched on ``key``) and equal columns, within tolerance."""
    got = [r.asDict() for r in spark_df.collect()]
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = [dict(zip(cols, (_norm(v) for v in row))) for row in cur.fetchall()]
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    gk = {tuple(r[k] for k in key): r for r in got}
    wk = {tuple(r[k] for k in key): r for r in want}
    assert len(gk) == len(got), "key not unique in the Spark result"
    assert gk.keys() == wk.keys()
    for k, w in wk.items():
        g = gk[k]
        for c in cols:
            assert close(_norm(g[c]), w[c], rel, abs_), (k, c, g[c], w[c])
