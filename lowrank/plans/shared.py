"""Reductions of the shared tables: the 64-wide embeddings and the line-item measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.arrays import finite_cells, times_columns, row_major_to_columns
from lowrank.operators.em import components_long, fit_on_moments
from lowrank.operators.moments import moments
from lowrank.session import materialize
from lowrank.sources.tables import read_table

EMBEDDING_WIDTH = 64
# Divisors that bring the four line-item measures to comparable units before fitting.
LINEITEM_SCALE = {"l_quantity": 50.0, "l_extendedprice": 1e5, "l_discount": 0.1, "l_tax": 0.08}


def embedding_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings cast to double; null, short, long or non-finite vectors are left out."""
    e = read_table(spark, folder, "embeddings").select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("features")
    )
    return e.filter(
        F.col("features").isNotNull()
        & (F.size("features") == EMBEDDING_WIDTH)
        & finite_cells("features")
    ).withColumn("dataset", F.lit("embeddings"))


def fit_single(rows: DataFrame, dim: int, max_iters: int = 100, tol: float = 1e-4,
               start_loadings=None, start_noise_var=None) -> DataFrame:
    """Fit one matrix (all of ``rows``, keyed ``dataset``) and return its fit row."""
    mom = moments(rows.select("dataset", "features"))
    runs = mom.select(
        "dataset", F.lit(dim).alias("dim"), "n", "mean", "scatter",
        F.lit(max_iters).alias("max_steps"), F.lit(tol).alias("tolerance"),
    )
    if start_loadings is not None:
        runs = runs.withColumn(
            "start_loadings", F.array(*[F.lit(float(v)) for v in start_loadings])
        ).withColumn("start_noise_var", F.lit(float(start_noise_var)))
    return fit_on_moments(runs)


def reduce_embeddings_2d(spark: SparkSession, folder: str, dim: int = 2) -> DataFrame:
    """Reduce the embeddings to ``dim`` coordinates ``z = y·C`` with the seeded EM fit."""
    rows = embedding_rows(spark, folder)
    fit = materialize(fit_single(rows, dim))
    model = F.broadcast(fit.select(
        "dataset", row_major_to_columns(F.col("loadings"), F.col("dim")).alias("_cols")
    ))
    z = rows.join(model, "dataset").withColumn("_z", times_columns("features", "_cols"))
    return z.select(
        "vec_id", "label", *[F.col("_z")[k].alias(f"z{k}") for k in range(dim)]
    )


def lineitem_rows(spark: SparkSession, folder: str) -> DataFrame:
    li = read_table(spark, folder, "lineitem").select(*LINEITEM_SCALE)
    scaled = [F.col(c) / F.lit(s) for c, s in LINEITEM_SCALE.items()]
    return li.select(F.array(*scaled).alias("features")).filter(
        finite_cells("features")
    ).withColumn("dataset", F.lit("lineitem"))


def lineitem_measures_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Two components of the four scaled line-item measures: a long, narrow matrix."""
    fit = materialize(fit_single(lineitem_rows(spark, folder), 2))
    return components_long(fit).join(
        fit.select("dataset", "noise_var", "iterations", "n_rows"), "dataset"
    ).drop("dataset")
