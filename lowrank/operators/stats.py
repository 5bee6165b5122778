"""Per-feature statistics of row matrices as native Spark aggregates.

Rows are exploded into ``(key, feature, value)`` inside the scan's code-generated stage and
aggregated with partial (map-side) aggregation, so only one partial per key and feature
leaves each task.  Spark's central-moment aggregates merge partial variances with the
pairwise update, so data far from the origin keeps its digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells(rows: DataFrame, key: str = "dataset", vec: str = "features") -> DataFrame:
    return rows.select(key, F.posexplode(vec).alias("feature", "value")).withColumn(
        "feature", F.col("feature").cast("int")
    )


def feature_summary(rows: DataFrame, key: str = "dataset", vec: str = "features") -> DataFrame:
    """Per key and feature: n_rows, mean, sample stddev, min and max.

    Merged partial sums leave rounding residues, so a constant feature takes its own value as mean and
    0 as deviation.
    """
    constant = F.min("value") == F.max("value")
    return cells(rows, key, vec).groupBy(key, "feature").agg(
        F.count("value").alias("n_rows"),
        F.when(constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
        F.when(constant & (F.count("value") > 1), 0.0).otherwise(F.stddev_samp("value")).alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def column_means(rows: DataFrame, key: str = "dataset", vec: str = "features") -> DataFrame:
    """Per key and feature: the row count and the feature's mean."""
    return cells(rows, key, vec).groupBy(key, "feature").agg(
        F.count("value").alias("n_rows"), F.avg("value").alias("mean")
    )


def as_arrays(long: DataFrame, key: str = "dataset", index: str = "feature", **cols) -> DataFrame:
    """Gather per-feature values back into arrays ordered by feature, e.g. ``means="mean"``.

    Each key gathers at most D values, the declared width of its matrix.
    """
    s = F.array_sort(F.collect_list(F.struct(F.col(index).alias("_i"),
                                             *[F.col(v).alias(k) for k, v in cols.items()])))
    agg = long.groupBy(key).agg(s.alias("_s"))
    return agg.select(key, *[F.transform("_s", _field(k)).alias(k) for k in cols])


def _field(name: str):
    return lambda e: e[name]


def centered_frobenius(rows: DataFrame, key: str = "dataset", vec: str = "features") -> DataFrame:
    """Per key: ``frob_sq = Σᵢⱼ (yᵢⱼ − μⱼ)²`` as Σⱼ n·var_popⱼ, and its square root."""
    per_feature = cells(rows, key, vec).groupBy(key, "feature").agg(
        F.count("value").alias("n"), F.var_pop("value").alias("v")
    )
    return per_feature.groupBy(key).agg(
        F.max("n").alias("n_rows"), F.sum(F.col("n") * F.col("v")).alias("frob_sq")
    ).withColumn("frob_norm", F.sqrt("frob_sq"))


def approx_quantiles(rows: DataFrame, key: str = "dataset", vec: str = "features",
                     probs=(0.01, 0.5, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per key and feature: approximate percentiles that are actual values of the feature.

    ``accuracy`` bounds the rank error by ``n / accuracy``.
    """
    q = F.percentile_approx("value", list(probs), accuracy)
    out = cells(rows, key, vec).groupBy(key, "feature").agg(
        F.count("value").alias("n_rows"), q.alias("_q")
    )
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    return out.select(key, "feature", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
