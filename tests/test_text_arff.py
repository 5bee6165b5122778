"""Text matrices and attribute-relation files built by the test, odd lines included."""

import datetime as dt
import os
import tempfile
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lowrank.plans import matrices
from lowrank.sources import text

CATALOGUE = pd.DataFrame({
    "dataset": ["t-3", "a-2"], "layout": ["text", "arff"], "n_features": [3, 2],
    "class_list": [None, "two"], "target_dim": [1, 2], "max_iters": [50, 50], "tolerance": [1e-6, 1e-6],
    "title": ["t", "a"], "registered_at": [dt.datetime(2024, 1, 1)] * 2,
})

# Made up for the test: padded fields, exponents, a header, ragged and malformed lines.
TEXT_LINES = [
    "1,2,3", "", " 4 , 5 ,6\r", "7e0,8.,.9", "c0,c1,c2", "1,2", "1,2,3,4", "?,1,2", "nan,1,2",
    "1,inf,2", "1,2,3", "   ", "1,5,-2.5E+01", "NA,1,1", "1,,2",
]

# Made-up attribute-relation files: one good, and one for each way a file is refused.
ARFF_FILES = {
    "landing/arff/a-2/good.arff": [
        "% made-up study file", "@RELATION r", "@attribute 'first value' REAL", "@ATTRIBUTE x2 integer",
        "@attribute class { yes , no}", "", "@DATA", "1,2,yes", "% a comment among data", "3,4,'no'\r", "5,6, yes",
    ],
    "landing/arff/a-2/missing.arff": [
        "@relation r", "@attribute a numeric", "@attribute b numeric", "@attribute class {yes,no}",
        "@data", "1,?,yes", "2,3,?",
    ],
    "landing/arff/a-2/unlisted.arff": [
        "@relation r", "@attribute a numeric", "@attribute b numeric", "@attribute class {yes,no}",
        "@data", "1,1,YES", "2,3,no",
    ],
    "landing/arff/a-2/sparse.arff": [
        "@relation r", "@attribute a numeric", "@attribute b numeric", "@attribute class {yes,no}",
        "@data", "{0 1, 2 yes}",
    ],
    "landing/arff/a-2/dated.arff": [
        "@relation r", "@attribute a numeric", "@attribute d date 'yyyy-MM-dd'", "@attribute class {yes,no}",
        "@data", "1,2024-01-01,yes",
    ],
}


@pytest.fixture(scope="module")
def built():
    folder = tempfile.mkdtemp(prefix="lowrank-built-")
    CATALOGUE.to_parquet(os.path.join(folder, "datasets.parquet"), coerce_timestamps="us")
    pd.DataFrame({"list_name": ["two", "two"], "position": [0, 1], "class_name": ["yes", "no"]}).to_parquet(
        os.path.join(folder, "class_lists.parquet"))
    pd.DataFrame({"path": "landing/text/t-3/f.csv", "line_no": np.arange(1, len(TEXT_LINES) + 1),
                  "line": TEXT_LINES}).to_parquet(os.path.join(folder, "matrix_text.parquet"))
    rows = [(p, i + 1, line) for p, lines in ARFF_FILES.items() for i, line in enumerate(lines)]
    pd.DataFrame(rows, columns=["path", "line_no", "line"]).to_parquet(os.path.join(folder, "arff_text.parquet"))
    return folder


def test_text_lines_are_classified(spark, built):
    rows = {r.line_no: r.values for r in text.read_matrix_text(spark, built).collect()}
    assert rows == {1: [1.0, 2.0, 3.0], 3: [4.0, 5.0, 6.0], 4: [7.0, 8.0, 0.9], 11: [1.0, 2.0, 3.0],
                    13: [1.0, 5.0, -25.0]}
    q = {r.line_no: (r.reason, r.line) for r in text.text_line_quarantine(spark, built).collect()}
    assert q[5][0] == "bad_field" and q[6][0] == "wrong_width" and q[7][0] == "wrong_width"
    assert {q[k][0] for k in (8, 9, 10, 14, 15)} == {"bad_field"}
    assert 2 not in q and 12 not in q
    rep = text.text_matrix_report(spark, built).collect()[0]
    assert (rep.n_lines, rep.n_blank, rep.n_rows, rep.n_wrong_width, rep.n_bad_field) == (15, 2, 5, 2, 6)
    assert rep.n_distinct_rows == 4 and rep.run_ok


def test_reduced_text_is_numbered_in_input_order(spark, built):
    out = matrices.write_reduced_text(spark, built).orderBy("row_no").collect()
    assert [r.row_no for r in out] == [1, 2, 3, 4, 5]
    for r in out:
        assert [float(v) for v in r.line.split(",")] == r.reduced
    comp = matrices.write_components_text(spark, built).orderBy("feature").collect()
    assert len(comp) == 3 and all(len(r.loadings) == 1 for r in comp)


def lines_in_order(folder):
    """The numbers of all part files, taken in name order."""
    text = "".join(part.read_text() for part in sorted(Path(folder).glob("part-*")))
    return np.array([[float(v) for v in line.split(",")] for line in text.splitlines()])


def test_text_job_on_more_columns_than_rows(spark, tmp_path):
    y = np.random.default_rng(2).normal(size=(9, 50)) + 3
    (tmp_path / "m.txt").write_text("\n".join(",".join(map(repr, r.tolist())) for r in y))
    res = matrices.reduce_text_job(spark, str(tmp_path / "m.txt"), str(tmp_path / "out"), dim=2, max_iters=20)
    assert (res["n_rows"], res["n_features"], res["iterations"]) == (9, 50, 20)
    c = lines_in_order(tmp_path / "out_C")
    assert c.shape == (50, 2)
    assert np.allclose(lines_in_order(tmp_path / "out_reduced"), y @ c)


def test_text_job_writes_and_refuses_existing_output(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    rng = np.random.default_rng(1)
    y = rng.normal(size=(30, 4))
    (src / "m.txt").write_text("\r\n".join(",".join(repr(float(v)) for v in r) for r in y))
    out = str(tmp_path / "out")
    res = matrices.reduce_text_job(spark, str(src), out, dim=2, max_iters=20)
    assert res["n_rows"] == 30 and res["n_features"] == 4
    c, red = lines_in_order(out + "_C"), lines_in_order(out + "_reduced")
    assert c.shape == (4, 2)
    assert np.allclose(red, y @ c)
    with pytest.raises(Exception):
        matrices.reduce_text_job(spark, str(src), out, dim=2, max_iters=20)


@pytest.mark.parametrize("single_file", [True, False])
def test_exports_keep_the_order_of_lines(spark, built, tmp_path, single_file):
    out = str(tmp_path / "t")
    matrices.export_text_reductions(spark, built, out, single_file)
    parts = sorted(Path(out + "_reduced/dataset=t-3").glob("part-*"))
    assert (len(parts) == 1) == single_file
    want = [r.line for r in matrices.write_reduced_text(spark, built).orderBy("row_no").collect()]
    assert "".join(p.read_text() for p in parts).splitlines() == want and len(want) == 5
    assert spark.read.parquet(out + "_quarantine").count() == 8
    num = str(tmp_path / "n")
    matrices.write_numeric_text(spark, built, num)
    parts = os.listdir(num)
    assert len([p for p in parts if p.startswith("file=")]) == 1


def test_text_scores_sum_to_zero(spark, built):
    rows = matrices.text_latent_scores(spark, built).collect()
    assert len(rows) == 5
    s = np.sum(np.array([r.scores for r in rows]), axis=0)
    assert np.allclose(s, 0.0, atol=1e-9)


def test_text_job_refuses_bad_requests(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "m.txt").write_text("1,2,3\n4,5,6\n7,8,10\n")
    for dim in (0, 4):
        with pytest.raises(ValueError):
            matrices.reduce_text_job(spark, str(src), str(tmp_path / f"out{dim}"), dim=dim)
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "blank.txt").write_text("\n  \n")
    with pytest.raises(ValueError):
        matrices.reduce_text_job(spark, str(empty), str(tmp_path / "out_e"), dim=1)
