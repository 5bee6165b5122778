"""Comma-separated text sinks for components and reduced rows.

Values are written with the shortest decimal that parses back to the same double.  Output
folders must not exist yet: every writer fails on an existing path instead of replacing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.arrays import join_shortest


def text_lines(df: DataFrame, values: str, out: str = "line") -> DataFrame:
    """Add ``out``: ``values`` joined by ',' in shortest round-trip form."""
    return df.withColumn(out, join_shortest(F.col(values)))


def write_ordered_lines(df: DataFrame, path: str, order_cols: list[str], line: str = "line",
                        single_file: bool = False) -> None:
    """Write ``line`` as text in ``order_cols`` order.

    By default the rows are range-partitioned on the order key and written in parallel, so
    part files taken in name order hold the lines in order.  ``single_file`` writes one file
    through one task, for consumers that need exactly one file.
    """
    if single_file:
        out = df.repartition(1).sortWithinPartitions(*order_cols)
    else:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    out.select(line).write.mode("errorifexists").text(path)


def write_lines_per_dataset(df: DataFrame, path: str, order_col: str, line: str = "line",
                            key: str = "dataset", single_file: bool = False) -> None:
    """One folder ``<key>=<value>`` of text files per ``key`` value, lines in ``order_col`` order.

    Ranges of (key, order) are written in parallel, so a large dataset has several part files, whose name order is the
    order of its lines.  ``single_file`` writes one file per value, through one task each.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(n, key) if single_file else df.repartitionByRange(n, key, order_col)
    dealt.sortWithinPartitions(key, order_col).select(key, line).write.mode("errorifexists").partitionBy(key).text(path)
