"""Text matrices kept as reduced rows and a model, and rebuilt from these when the original files are gone.

An archive is a folder with two tables: ``models`` (components, column means and fit parameters of each dataset) and
``reduced`` (the rows in file order).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.arrays import row_major_to_columns, subtract, times_columns
from lowrank.operators.loadings import way_back
from lowrank.plans.matrices import reduce_keyed, reduced_text_rows, text_fits, text_rows
from lowrank.plans.models import load_models, save_models
from lowrank.session import broadcast_if_small, checkpoint_dir
from lowrank.sources.tables import catalogue


def archive_text_matrices(spark: SparkSession, folder: str, path: str) -> None:
    """Fit and reduce every text dataset and write the archive to ``path``; existing tables there are refused."""
    rows = text_rows(spark, folder)
    fits = text_fits(spark, folder, rows)
    save_models(fits, catalogue(spark, folder), os.path.join(path, "models"))
    reduced = reduced_text_rows(reduce_keyed(rows, fits)).select("dataset", "row_no", "reduced")
    reduced.write.mode("errorifexists").parquet(os.path.join(path, "reduced"))


def restore_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(dataset, row_no, restored)`` from an archive alone.

    Many rows have the same reduction. The restored one is the nearest to the column means, so a dataset's restored rows
    have the means of the original ones. Values are not rounded: a coded class may come back as a fraction.
    """
    models = load_models(spark, os.path.join(path, "models"))
    columns = row_major_to_columns(F.col("loadings"), F.col("dim"))
    centre = models.withColumn("_cols", columns).select("dataset", "means", times_columns("means", "_cols").alias("_centre"))
    small = broadcast_if_small(centre.join(way_back(models, "_back"), "dataset"))
    rows = spark.read.parquet(os.path.join(path, "reduced")).join(small, "dataset")
    away = times_columns(subtract("reduced", "_centre"), "_back")
    return rows.select("dataset", "row_no", F.zip_with("means", away, lambda mean, x: mean + x).alias("restored"))


def restore_text_matrix(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive all text matrices at ``path``, by default a new folder among the checkpoints, and rebuild them from there."""
    path = path or os.path.join(checkpoint_dir(spark), f"archive-{uuid.uuid4().hex}")
    archive_text_matrices(spark, folder, path)
    return restore_archive(spark, path)
