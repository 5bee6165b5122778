"""Streaming jobs over profile deliveries, each run to the end of the available input.

Each call starts a fresh stream whose state lives in a new folder under the session's
checkpoint folder; ``run_ingest`` with a kept folder resumes a stopped stream instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.operators.em import fit_on_moments
from lowrank.plans.states import latest_states
from lowrank.session import checkpoint_dir, is_folder
from lowrank.sources.tables import LAYOUT_ROWS, catalogue, dim_ok
from lowrank.streaming.ingest import (
    arrival_counts, current_table, reduced_table, run_ingest, stream_moments,
)

PROFILES_FILE = "profiles.parquet"


def _fresh_root(spark: SparkSession) -> str:
    return os.path.join(checkpoint_dir(spark), f"stream-{uuid.uuid4().hex}")


def ingest_folder(spark: SparkSession, folder: str, models: DataFrame | None = None,
                  keep: tuple[str, ...] = ()) -> str:
    """Stream the profile deliveries of ``folder`` and return the stream's state folder."""
    root = _fresh_root(spark)
    table = os.path.join(folder, PROFILES_FILE)
    source, glob = (table, None) if is_folder(spark, table) else (folder, PROFILES_FILE)
    run_ingest(spark, source, root, catalogue(spark, folder, LAYOUT_ROWS), models=models,
               glob=glob, keep=keep)
    return root


def stream_upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, ingest_folder(spark, folder))


def stream_dataset_moments(spark: SparkSession, folder: str) -> DataFrame:
    mom = stream_moments(spark, ingest_folder(spark, folder, keep=("moments",)))
    trace = F.aggregate(
        F.sequence(F.lit(0), F.size("mean") - 1), F.lit(0.0),
        lambda acc, i: acc + F.col("scatter")[i * F.size("mean") + i],
    )
    return mom.select("dataset", F.col("n").alias("n_rows"), F.col("mean").alias("means"),
                      trace.alias("frob_sq"))


def stream_scatter_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each fit-ready dataset from the moments the stream accumulated."""
    mom = stream_moments(spark, ingest_folder(spark, folder, keep=("moments",)))
    cat = catalogue(spark, folder, LAYOUT_ROWS).filter(dim_ok())
    runs = mom.filter(F.col("n") >= 2).join(F.broadcast(cat), "dataset").select(
        "dataset", F.col("target_dim").alias("dim"), "n", "mean", "scatter",
        F.col("max_iters").alias("max_steps"), "tolerance",
    )
    return fit_on_moments(runs).select("dataset", "n_rows", "iterations", "status", "noise_var")


def stream_daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_counts(spark, ingest_folder(spark, folder, keep=("deliveries",)))


def stream_project_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce profiles as they arrive with the saved model of their dataset (fixed for the run)."""
    models = latest_states(spark, folder).filter(F.col("layout") == LAYOUT_ROWS).select(
        "dataset", "loadings", "dim"
    )
    return reduced_table(spark, ingest_folder(spark, folder, models=models))
