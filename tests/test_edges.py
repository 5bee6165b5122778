"""Cases at the edge of what the jobs promise."""

import os

import pytest
from pyspark.sql import functions as F

from lowrank.operators.stats import feature_summary
from lowrank.plans.dense import reconstruction_error
from lowrank.sources.tables import read_table
from lowrank.sources.text import parse_lines
from lowrank.streaming.queries import stream_upsert_profiles


@pytest.mark.parametrize("value", [0.1, 12.9])
def test_constant_feature_has_no_deviation(spark, value):
    rows = spark.range(0, 44, 1, 4).select(F.lit("a").alias("dataset"), F.array(F.lit(value)).alias("features"))
    got = feature_summary(rows).first()
    assert (got.mean, got.stddev) == (value, 0.0)


def test_numbers_beyond_double_are_bad_fields(spark):
    lines = spark.createDataFrame([("a", "p", 1, "1,1e999"), ("a", "p", 2, "1,1e99")], "dataset string, path string, line_no long, line string")
    widths = spark.createDataFrame([("a", 2)], "dataset string, n_features int")
    assert [r.status for r in parse_lines(lines, widths).orderBy("line_no").collect()] == ["bad_field", "row"]


def test_reconstruction_error_columns(spark, sf0001):
    assert reconstruction_error(spark, sf0001).columns == ["dataset", "profile_id", "error"]


def test_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    for name in ("profiles", "datasets"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    got, want = (stream_upsert_profiles(spark, str(x)) for x in (tmp_path, sf0001))
    assert got.count() == want.count() > 0
