"""Generic operators on small frames built by the test."""

import numpy as np
import pytest

from lowrank.operators.labels import encode_with_list
from lowrank.operators.products import indexed_row_sum, matrix_sum, outer_products
from lowrank.sources.text import read_matrix


def test_matrix_sum_and_outer_products(spark):
    m = [[[1.0, 2.0], [3.0, 4.0]], [[0.5, 0.0], [-1.0, 2.0]]]
    df = spark.createDataFrame([(x,) for x in m], "m array<array<double>>")
    got = {(r.i, r.j): r.value for r in matrix_sum(df, "m").collect()}
    assert got == {(0, 0): 1.5, (0, 1): 2.0, (1, 0): 2.0, (1, 1): 6.0}
    v = spark.createDataFrame([([1.0, 2.0],), ([3.0, -1.0],)], "v array<double>")
    op = {(r.i, r.j): r.value for r in outer_products(v, "v", "v").collect()}
    assert op == {(0, 0): 10.0, (0, 1): -1.0, (1, 0): -1.0, (1, 1): 5.0}


def test_indexed_row_sum_keeps_empty_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 1.0]), (2, [2.0, 3.0]), (2, [1.0, 0.0]), (None, [9.0, 9.0])],
                               "k int, v array<double>")
    got = {(r.k, r.feature): r.value for r in indexed_row_sum(df, "k", "v", 4, 2).collect()}
    assert got == {(0, 0): 1.0, (0, 1): 1.0, (1, 0): 0.0, (1, 1): 0.0, (2, 0): 3.0, (2, 1): 3.0,
                   (3, 0): 0.0, (3, 1): 0.0}


def test_encode_with_list_is_exact(spark):
    df = spark.createDataFrame([("a",), ("B",), (" a",), (None,), ("b",)], "c string")
    got = [r.class_code for r in encode_with_list(df, "c", ["a", "b"]).collect()]
    assert got == [0, None, None, None, 1]


def test_read_matrix_from_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1, 2,3e0\r\n\r\n4,5,6")
    rows = sorted((r.line_no, r.values) for r in read_matrix(spark, str(tmp_path)).collect())
    assert rows == [(1, [1.0, 2.0, 3.0]), (3, [4.0, 5.0, 6.0])]
    (tmp_path / "a.csv").write_text("1,2,3\n4,x,6")
    with pytest.raises(ValueError):
        read_matrix(spark, str(tmp_path))
