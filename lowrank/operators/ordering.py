"""Distributed row numbering that never gathers a group into one task.

Rows are range-partitioned and sorted on the order key; each task then knows the position of
its rows within the partition.  A small table of per-(partition, group) counts — one row per
partition a group touches — gives every partition its offset, which is broadcast back.  A
group holding a third of all rows is therefore numbered by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowrank.session import broadcast_if_small, materialize


def _offsets(stats: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str],
                out: str = "row_no", n_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row within its group in ``order_cols`` order."""
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Positions must be read from one evaluation of the sort, so it is written once.
    ranged = materialize(ranged)
    stats = ranged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mono").alias("_first")
    )
    # One row per partition and group: bounded by the partition count times the groups.
    off = F.broadcast(_offsets(stats, group_cols, "_pid"))
    return ranged.join(off, ["_pid", *group_cols]).withColumn(
        out, (F.col("_off") + F.col("_mono") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_mono", "_cnt", "_first", "_off")


def number_lines(raw: DataFrame, path: str = "path", start: str = "_start", mono: str = "_mono",
                 out: str = "line_no") -> DataFrame:
    """Line numbers of text read in file order: splits are ordered by their start offset,
    lines within a split by their read position."""
    pid = F.spark_partition_id()
    tagged = raw.withColumn("_pid", pid)
    stats = tagged.groupBy(path, start, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(mono).alias("_first")
    ).withColumn("_ord", F.struct(start, "_pid"))
    # One offset row per file split: it grows with the number of files, so it is broadcast
    # only after counting.
    off = broadcast_if_small(_offsets(stats, [path], "_ord").drop("_ord"))
    return tagged.join(off, [path, start, "_pid"]).withColumn(
        out, (F.col("_off") + F.col(mono) - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_cnt", "_first", "_off", start, mono)
