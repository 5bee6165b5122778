"""Element-wise sums of matrices carried by rows, and of products of row vectors.

Every task sums its own rows first and emits one partial per output cell, not one per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_sum(df: DataFrame, col: str, key: str | None = None) -> DataFrame:
    """Sum a column of equally shaped matrices (``array<array<double>>``) element-wise.

    Returns ``(key, i, j, value)``; ``key`` groups independent sums when given.
    """
    keys = [key] if key else []
    return (
        df.select(*keys, F.posexplode(col).alias("i", "_row"))
        .select(*keys, "i", F.posexplode("_row").alias("j", "_v"))
        .groupBy(*keys, "i", "j")
        .agg(F.sum("_v").alias("value"))
        .select(*keys, F.col("i").cast("int"), F.col("j").cast("int"), "value")
    )


def outer_products(df: DataFrame, left: str, right: str, key: str | None = None) -> DataFrame:
    """``Σ leftᵀ·right`` over rows: ``(key, i, j, value)`` with ``value = Σ left[i]·right[j]``; ``key`` groups independent sums.

    Each Arrow batch is one matrix product, and a task passes on one matrix for each key that it has seen.
    """
    if key is None:
        return outer_products(df.withColumn("_all", F.lit("")), left, right, "_all").drop("_all")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            keys = batch[key].dictionary_encode()
            codes = keys.indices.to_numpy()
            for code, name in enumerate(keys.dictionary.to_pylist()):
                own = batch.filter(pa.array(codes == code))
                x, y = (np.asarray(own[side].flatten()).reshape(len(own), -1) for side in (left, right))
                totals[name] = totals.get(name, 0) + x.T @ y
        for name, total in totals.items():
            i, j = np.indices(total.shape, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * total.size, pa.string()), pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())],
                [key, "i", "j", "value"])

    rows = df.select(F.col(key).cast("string").alias(key), left, *({right} - {left}))
    return rows.mapInArrow(sums, f"{key} string, i int, j int, value double").groupBy(key, "i", "j").agg(F.sum("value").alias("value"))


def indexed_row_sum(df: DataFrame, index: str, col: str, n_rows: int, width: int) -> DataFrame:
    """Add each row vector into the matrix row its ``index`` names; untouched rows stay 0.

    Returns every ``(index, feature, value)`` of the ``n_rows × width`` matrix; the grid comes
    from ``spark.range`` and the sums are left-joined onto it.
    """
    spark = df.sparkSession
    sums = (
        df.filter(F.col(index).isNotNull())
        .select(F.col(index).cast("long").alias("_idx"), F.posexplode(col).alias("feature", "_v"))
        .groupBy("_idx", "feature")
        .agg(F.sum("_v").alias("value"))
    )
    rows = spark.range(n_rows).select(
        F.col("id").alias("_idx"), F.sequence(F.lit(0), F.lit(width - 1)).alias("_f")
    ).select("_idx", F.explode("_f").alias("feature"))
    return rows.join(sums, ["_idx", "feature"], "left").select(
        F.col("_idx").alias(index), F.col("feature").cast("int"), F.coalesce("value", F.lit(0.0)).alias("value")
    )
