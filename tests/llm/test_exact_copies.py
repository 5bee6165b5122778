"""Exact copies against SQL and against a plain grouping."""

import hashlib
import os
import re

import duckdb
import pytest
from lowrank.llm.exact_copies import EXACT_COPIES_SQL, document_exact_copies, exact_copies, without_copies


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equal_to_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{path}/documents.parquet'")
    expected = con.execute(EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, document_exact_copies(spark, path).collect())) == sorted(expected)


def test_group_over_many_ranges(spark):
    texts = ["same  text"] * 3000 + ["same\ttext"] * 3000 + [None, "", " ", "\n\v", "same text ", "é" * 50_000, "é" * 50_000 + "a"] * 2
    rows = [(7 * i % 6007 if i < 6007 else i, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, range int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_copies(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    assert sorted(map(tuple, got)) == sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)


def test_rows_that_stay(spark):
    docs = spark.createDataFrame([(2, "a b", 1), (2, "a b", 1), (2, "c", 2), (None, "a  b", 3), (None, "d", 4), (None, "d", 4), (1, None, 5)],
                                 "doc_id long, text string, keep_id int")
    out = without_copies(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(2, "a b", 1), (2, "c", 2), (None, "d", 4), (1, None, 5)], key=str)
    assert exact_copies(docs.limit(0)).collect() == []
