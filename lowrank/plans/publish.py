"""Publishing and restartable fitting of the dense profile datasets.

``publish_profiles`` writes the models, components, quarantine and reduced rows to a fresh
location.  ``resume_profile_fits`` runs the fits as a sequence of saved steps: the moments
pass is written once, and after every ``steps_per_save`` EM steps each dataset's state is
appended to a state table, so a stopped run restarts from its last saved step and a run that
has finished runs no further steps.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowrank.operators.em import CAP, CONVERGED, SINGULAR, components_long, fit_on_moments
from lowrank.plans import dense
from lowrank.session import path_exists
from lowrank.sources.profiles import profile_quarantine


def publish_profiles(spark: SparkSession, folder: str, output: str) -> None:
    """Write ``models``, ``components``, ``quarantine`` and ``reduced`` under ``output``."""
    if path_exists(spark, output):
        raise FileExistsError(f"output location already exists: {output}")
    fits = dense.fitted_profiles(spark, folder)
    fits.select(*dense.FIT_SUMMARY, "means", "loadings").write.mode("errorifexists").parquet(
        os.path.join(output, "models"))
    components_long(fits).write.mode("errorifexists").parquet(os.path.join(output, "components"))
    profile_quarantine(spark, folder).write.mode("errorifexists").parquet(os.path.join(output, "quarantine"))
    dense.reduce_profiles(spark, folder, fits).write.mode("errorifexists").parquet(
        os.path.join(output, "reduced"))


def _saved_states(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = os.path.join(state_dir, "states")
    if not path_exists(spark, path):
        return None
    w = Window.partitionBy("dataset").orderBy(F.col("iteration").desc(), F.col("done").desc())
    return spark.read.parquet(path).withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def resume_profile_fits(spark: SparkSession, folder: str, state_dir: str,
                        steps_per_save: int = 1, max_rounds: int | None = None) -> DataFrame:
    """Fit every fit-ready dense dataset, saving its state after every ``steps_per_save`` steps.

    A dataset starts from its own last saved state when there is one, else from the newest
    usable state in ``model_states``, else from the seeded start.  ``max_rounds`` stops the
    run early (as an interruption would); calling again continues it.
    """
    # A folder without its end mark was left by an interrupted run; the next number is free or complete.
    mom_path = next(path for number in itertools.count() if (path := os.path.join(state_dir, f"moments-{number}"))
                    and path_exists(spark, os.path.join(path, "_SUCCESS")) == path_exists(spark, path))
    if not path_exists(spark, mom_path):
        dense.profile_moments(spark, folder).write.parquet(mom_path)
    mom = spark.read.parquet(mom_path)
    base = dense._restart_runs(spark, folder, mom).drop("state_id")
    rounds = 0
    while True:
        saved = _saved_states(spark, state_dir)
        runs = base
        if saved is not None:
            s = saved.select(
                "dataset", F.col("iteration").alias("_it"), F.col("loadings").alias("_l"),
                F.col("noise_var").alias("_ss"), "done",
            )
            runs = runs.join(s, "dataset", "left").filter(F.coalesce("done", F.lit(False)) == F.lit(False))
            runs = runs.select(
                "dataset", "dim", "n", "mean", "scatter", "max_steps", "tolerance",
                F.coalesce("_l", "start_loadings").alias("start_loadings"),
                F.coalesce("_ss", "start_noise_var").alias("start_noise_var"),
                F.coalesce("_it", "start_iteration").alias("start_iteration"),
            )
        left = F.col("max_steps") - F.coalesce("start_iteration", F.lit(0))
        runs = runs.withColumn("_left", left)
        if runs.filter(F.col("_left") >= 0).limit(1).count() == 0 or (max_rounds is not None and rounds >= max_rounds):
            break
        chunk = runs.withColumn("max_steps", F.greatest(F.lit(0), F.least(F.lit(steps_per_save), F.col("_left"))))
        fits = fit_on_moments(chunk.drop("_left")).join(
            runs.select("dataset", F.col("max_steps").alias("_cap")), "dataset"
        )
        done = F.col("status").isin(CONVERGED, SINGULAR) | (
            (F.col("status") == CAP) & (F.col("iterations") >= F.col("_cap"))
        )
        fits.select(
            "dataset", "dim", F.col("iterations").alias("iteration"), "loadings", "noise_var",
            "status", done.alias("done"),
        ).write.mode("append").parquet(os.path.join(state_dir, "states"))
        rounds += 1
    final = _saved_states(spark, state_dir)
    if final is None:
        return spark.createDataFrame([], "dataset string, iterations int, status string, noise_var double")
    return final.select("dataset", F.col("iteration").alias("iterations"), "status", "noise_var", "done")
