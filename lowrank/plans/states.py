"""Saved fit states: which one a restart or a scoring job should use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowrank.sources.tables import catalogue, read_table


def usable_states(spark: SparkSession, folder: str) -> DataFrame:
    """States of catalogued datasets whose dim is the target and whose loadings are D×dim."""
    cat = F.broadcast(catalogue(spark, folder).select("dataset", "layout", "n_features", "target_dim"))
    st = read_table(spark, folder, "model_states")
    return st.join(cat, "dataset").filter(
        (F.col("dim") == F.col("target_dim"))
        & (F.size("loadings") == F.col("n_features") * F.col("dim"))
    )


def latest_states(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the usable state with the greatest iteration, then the latest save."""
    w = Window.partitionBy("dataset").orderBy(F.col("iteration").desc(), F.col("saved_at").desc())
    return (
        usable_states(spark, folder)
        .withColumn("_r", F.row_number().over(w))
        .filter("_r = 1")
        .drop("_r")
    )


def latest_model_state(spark: SparkSession, folder: str) -> DataFrame:
    return latest_states(spark, folder).select(
        "dataset", "state_id", "iteration", "dim", "noise_var", "saved_at"
    )
