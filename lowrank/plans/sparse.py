"""Fits and reductions of the sparse matrices.

Narrow matrices (at most ``DENSE_MAX_WIDTH`` columns) are assembled into dense rows and fitted
on the scatter path in one pass; wider ones run the sparse EM, whose steps touch only the
non-zero cells: with rows packed once and the model broadcast when its D×d size is within
the broadcast limit, otherwise through joins of cells with per-column tables.  Both give the
fit of the matrix as if it were dense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.operators.em import FIT_DDL, components_long, fit_on_moments, trace_long
from lowrank.operators.moments import moments
from lowrank.operators.sparse_em import SparseState, fit_wide, pack_rows
from lowrank.session import materialize
from lowrank.sources.cells import (
    cells_to_dense_rows, centered_frobenius_sparse, clean_cells, column_sums, matrix_rows,
    row_counts, tagged_entries,
)
from lowrank.sources.tables import LAYOUT_CELLS, catalogue

DENSE_MAX_WIDTH = 1024

SUMMARY = ["dataset", "n_rows", "n_features", "dim", "iterations", "status", "noise_var", "frob_sq"]


def _params(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue(spark, folder, LAYOUT_CELLS).filter(
        (F.col("target_dim") >= 1) & (F.col("target_dim") <= F.col("n_features"))
    )


def sparse_fits(spark: SparkSession, folder: str):
    """``(summary, components, trace)``: one summary row per fitted matrix, its component table
    ``(dataset, col_idx, comp)`` (absent columns have zero loadings) and one trace row per step.

    The fits are saved under the session's checkpoint folder, keyed by the inputs' sizes and
    modification times, and later calls on unchanged inputs read them back.
    """
    import os

    from lowrank.session import checkpoint_dir, input_signature, path_exists

    inputs = [os.path.join(folder, f"{t}.parquet") for t in ("datasets", "sparse_cells")]
    key = input_signature(spark, inputs) + f"-{DENSE_MAX_WIDTH}"
    saved = os.path.join(checkpoint_dir(spark), f"sparse-fits-{key}")
    parts = [os.path.join(saved, n) for n in ("summary", "components", "trace")]
    if all(path_exists(spark, os.path.join(p, "_SUCCESS")) for p in parts):
        return tuple(spark.read.parquet(p) for p in parts)
    outputs = _compute_sparse_fits(spark, folder)
    if path_exists(spark, saved):
        # A partial save from an interrupted call: keep it untouched and do not reuse it.
        return tuple(materialize(o) for o in outputs)
    for o, p in zip(outputs, parts):
        o.write.mode("errorifexists").parquet(p)
    return tuple(spark.read.parquet(p) for p in parts)


def _compute_sparse_fits(spark: SparkSession, folder: str):
    params = _params(spark, folder).collect()
    narrow = [p for p in params if p["n_features"] <= DENSE_MAX_WIDTH]
    wide = [p for p in params if p["n_features"] > DENSE_MAX_WIDTH]
    summaries, comps, traces = [], [], []
    e = tagged_entries(spark, folder)
    cells = materialize(clean_cells(e))
    rows = materialize(row_counts(e))
    frob = centered_frobenius_sparse(cells, rows)
    if narrow:
        names = [p["dataset"] for p in narrow]
        dense = cells_to_dense_rows(spark, folder, DENSE_MAX_WIDTH).filter(F.col("dataset").isin(names))
        mom = moments(dense.select("dataset", "features"))
        cat = F.broadcast(catalogue(spark, folder, LAYOUT_CELLS))
        runs = mom.join(cat, "dataset").select(
            "dataset", F.col("target_dim").alias("dim"), "n", "mean", "scatter",
            F.col("max_iters").alias("max_steps"), "tolerance",
        )
        fits = materialize(fit_on_moments(runs))
        summaries.append(fits.select(*SUMMARY))
        traces.append(trace_long(fits))
        comps.append(
            components_long(fits).groupBy("dataset", "feature").agg(
                F.transform(F.array_sort(F.collect_list(F.struct("component", "loading"))),
                            lambda s: s["loading"]).alias("comp")
            ).select("dataset", F.col("feature").alias("col_idx"), "comp")
        )
    if wide:
        names = [p["dataset"] for p in wide]
        facts = {r["dataset"]: r for r in frob.filter(F.col("dataset").isin(names)).collect()}
        states = [
            SparseState(
                dataset=p["dataset"], n_rows=int(facts[p["dataset"]]["n_rows"]),
                n_features=int(p["n_features"]), dim=int(p["target_dim"]),
                max_steps=int(p["max_iters"]), tol=float(p["tolerance"]),
                frob_sq=float(facts[p["dataset"]]["frob_sq"]), noise_var=0.0,
            )
            for p in wide if p["dataset"] in facts
        ]
        if states:
            mu = column_sums(cells).join(F.broadcast(rows), "dataset").select(
                "dataset", "col_idx", (F.col("col_sum") / F.col("n_rows")).alias("mu")
            )
            mu = materialize(mu.filter(F.col("dataset").isin([s.dataset for s in states])))
            states, c = fit_wide(spark, pack_rows(cells.filter(F.col("dataset").isin(names))), mu, states)
            summaries.append(spark.createDataFrame(
                [(s.dataset, s.n_rows, s.n_features, s.dim, s.iterations, s.status, float(s.noise_var),
                  s.frob_sq) for s in states],
                "dataset string, n_rows bigint, n_features int, dim int, iterations int, "
                "status string, noise_var double, frob_sq double",
            ))
            comps.append(c)
            traces.append(spark.createDataFrame(
                [(s.dataset, i + 1, *map(float, t)) for s in states for i, t in enumerate(s.trace)],
                TRACE_DDL,
            ))
    if not summaries:
        empty = spark.createDataFrame([], FIT_DDL).select(*SUMMARY)
        return (empty, spark.createDataFrame([], "dataset string, col_idx int, comp array<double>"),
                spark.createDataFrame([], TRACE_DDL))
    summary = summaries[0] if len(summaries) == 1 else summaries[0].unionByName(summaries[1])
    comp = comps[0] if len(comps) == 1 else comps[0].unionByName(comps[1])
    trace = traces[0] if len(traces) == 1 else traces[0].unionByName(traces[1])
    # The narrow summary carries the dense frob_sq; report the sparse identity's value for all.
    summary = summary.drop("frob_sq").join(frob.select("dataset", "frob_sq"), "dataset")
    return summary.select(*SUMMARY), comp, trace


TRACE_DDL = "dataset string, iteration int, noise_var double, delta_c double, delta_ss double"


def fit_sparse_models(spark: SparkSession, folder: str) -> DataFrame:
    summary, _, _ = sparse_fits(spark, folder)
    return summary


def fit_trace_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sparse matrix and completed EM step: noise variance and change sizes."""
    _, _, trace = sparse_fits(spark, folder)
    return trace


def sparse_components(spark: SparkSession, folder: str) -> DataFrame:
    """``(dataset, col_idx, component, loading)`` for every column, zero rows included."""
    summary, comp, _ = sparse_fits(spark, folder)
    width = summary.select("dataset", "n_features", "dim").collect()
    parts = []
    for w in width:
        cols = spark.range(0, int(w["n_features"])).select(
            F.lit(w["dataset"]).alias("dataset"), F.col("id").cast("int").alias("col_idx")
        )
        parts.append(
            cols.join(comp.filter(F.col("dataset") == w["dataset"]), ["dataset", "col_idx"], "left")
            .select("dataset", "col_idx",
                    F.posexplode(F.coalesce("comp", F.array_repeat(F.lit(0.0), int(w["dim"]))))
                    .alias("component", "loading"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("component", F.col("component").cast("int"))


def write_sparse_components(spark: SparkSession, folder: str, output: str) -> None:
    """Write every sparse matrix's components, one row per column and component."""
    sparse_components(spark, folder).write.mode("errorifexists").partitionBy("dataset").parquet(output)


def project_sparse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``reduced[k] = Σ over the row's cells of value·C[col][k]``; rows without cells give 0."""
    summary, comp, _ = sparse_fits(spark, folder)
    dims = F.broadcast(summary.select("dataset", "dim"))
    e = tagged_entries(spark, folder)
    cells = clean_cells(e)
    dmax = max([r["dim"] for r in summary.select("dim").collect()] or [1])
    sums = cells.join(comp, ["dataset", "col_idx"]).groupBy("dataset", "row_key").agg(
        *[F.sum(F.col("value") * F.get("comp", k)).alias(f"r{k}") for k in range(dmax)]
    )
    rows = matrix_rows(e).join(dims, "dataset")
    out = rows.join(sums, ["dataset", "row_key"], "left")
    reduced = F.slice(
        F.array(*[F.coalesce(F.col(f"r{k}"), F.lit(0.0)) for k in range(dmax)]), 1, F.col("dim")
    )
    return out.select("dataset", "row_key", reduced.alias("reduced"))


def lineitem_sparse_frobenius(spark: SparkSession, folder: str) -> DataFrame:
    """Centred squared norm of the order × part quantity matrix, computed on its cells."""
    from lowrank.sources.tables import read_table

    li = read_table(spark, folder, "lineitem").filter(
        F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull()
    )
    cells = li.groupBy("l_orderkey", "l_partkey").agg(F.sum("l_quantity").alias("value")).select(
        F.lit("lineitem").alias("dataset"), F.col("l_orderkey").alias("row_key"),
        F.col("l_partkey").alias("col_idx"), "value",
    )
    n_rows = li.agg(F.countDistinct("l_orderkey").alias("n_rows")).withColumn("dataset", F.lit("lineitem"))
    n_cols = li.agg(F.countDistinct("l_partkey").alias("n_cols"))
    frob = centered_frobenius_sparse(cells.filter(F.col("value") != 0), n_rows)
    return frob.join(n_cols.withColumn("dataset", F.lit("lineitem")), "dataset").select(
        "n_rows", "n_cols", "frob_sq"
    )


# Reference SQL (DuckDB): Σ y² − Σⱼ (Σ column j)² / N over the order × part cells.
LINEITEM_SPARSE_FROBENIUS_SQL = """
WITH li AS (SELECT * FROM lineitem
            WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL),
c AS (SELECT l_orderkey, l_partkey, sum(l_quantity) AS v FROM li GROUP BY ALL),
n AS (SELECT count(DISTINCT l_orderkey) AS n_rows, count(DISTINCT l_partkey) AS n_cols FROM li)
SELECT n.n_rows::BIGINT AS n_rows, n.n_cols::BIGINT AS n_cols,
       (SELECT sum(v * v) FROM c) - (SELECT sum(s * s) FROM (SELECT sum(v) AS s FROM c GROUP BY l_partkey)) / n.n_rows AS frob_sq
FROM n
"""
