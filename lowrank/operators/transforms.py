"""Row-wise projections: centring, scaling, latent scores and the published reduction.

Every function here is a narrow transformation (no shuffle of rows).  Models and per-feature
statistics reach rows through a broadcast join on the dataset key: such a table holds at most
one row per catalogue dataset with D·d (or D) values, a size fixed by the catalogue and not by
the number of rows.  The arithmetic is JVM-side higher-order functions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.arrays import (
    combine_columns, row_major_to_columns, sq_norm, subtract, times_columns,
)


def model_columns(models: DataFrame, loadings: str = "loadings", dim: str = "dim") -> DataFrame:
    """Add ``comp_cols``: the component matrix as an array of its d columns."""
    return models.withColumn("comp_cols", row_major_to_columns(F.col(loadings), F.col(dim)))


def project(rows: DataFrame, models: DataFrame, vec: str = "features", out: str = "reduced",
            key: str = "dataset") -> DataFrame:
    """``out = y·C`` on the uncentred row, for models ``(key, loadings, dim)``."""
    m = F.broadcast(model_columns(models).select(key, "comp_cols"))
    return rows.join(m, key).withColumn(out, times_columns(vec, "comp_cols")).drop("comp_cols")


def latent_projection_table(models: DataFrame, key: str = "dataset") -> DataFrame:
    """Per model: ``P = C·M⁻¹`` as columns, with ``M = CᵀC + ss·I``; singular models dropped."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for r in pdf.itertuples(index=False):
            d = int(r.dim)
            c = np.asarray(r.loadings, dtype=np.float64).reshape(-1, d)
            m = c.T @ c + float(r.noise_var) * np.eye(d)
            try:
                m_inv = np.linalg.inv(m)
            except np.linalg.LinAlgError:
                continue
            if not np.isfinite(m_inv).all():
                continue
            p = c @ m_inv
            rows.append({key: getattr(r, key), "p_cols": [p[:, k] for k in range(d)],
                         "m_inv": m_inv.ravel()})
        return pd.DataFrame(rows, columns=[key, "p_cols", "m_inv"])

    return models.select(key, "loadings", "dim", "noise_var").groupBy(key).applyInPandas(
        fn, f"{key} string, p_cols array<array<double>>, m_inv array<double>"
    )


def latent_scores(rows: DataFrame, models: DataFrame, means: DataFrame, vec: str = "features",
                  key: str = "dataset") -> DataFrame:
    """E-step posterior mean ``x = (y − μ)·P`` per row; ``means`` holds ``(key, means)``."""
    p = F.broadcast(latent_projection_table(models, key).select(key, "p_cols"))
    mu = F.broadcast(means.select(key, "means"))
    return (
        rows.join(p, key).join(mu, key)
        .withColumn("scores", times_columns(subtract(vec, "means"), "p_cols"))
        .drop("p_cols")
    )


def reconstruction_error(scored: DataFrame, models: DataFrame, vec: str = "features",
                         key: str = "dataset") -> DataFrame:
    """``error = ‖(y − μ) − C·xᵀ‖²`` for rows carrying ``means`` and ``scores``."""
    m = F.broadcast(model_columns(models).select(key, "comp_cols"))
    recon = combine_columns("scores", "comp_cols")
    resid = subtract(subtract(vec, "means"), recon)
    return scored.join(m, key).withColumn("error", sq_norm(resid)).drop("comp_cols")


def center(rows: DataFrame, means: DataFrame, vec: str = "features", out: str = "centered",
           key: str = "dataset") -> DataFrame:
    """``out = y − μ`` with ``means`` a small ``(key, means)`` table."""
    mu = F.broadcast(means.select(key, F.col("means").alias("_mu")))
    return rows.join(mu, key).withColumn(out, subtract(vec, "_mu")).drop("_mu")


def standardize(rows: DataFrame, stats: DataFrame, vec: str = "features", out: str = "scaled",
                key: str = "dataset") -> DataFrame:
    """``(y − mean) / stddev`` per feature, 0 where the deviation is 0 or null.

    ``stats`` holds ``(key, means, stddevs)`` arrays.
    """
    st = F.broadcast(stats.select(key, F.col("means").alias("_mu"), F.col("stddevs").alias("_sd")))
    scaled = F.transform(
        F.col(vec),
        lambda x, j: F.when(
            F.col("_sd")[j].isNull() | (F.col("_sd")[j] == 0), F.lit(0.0)
        ).otherwise((x - F.col("_mu")[j]) / F.col("_sd")[j]),
    )
    return rows.join(st, key).withColumn(out, scaled).drop("_mu", "_sd")


def unpivot(rows: DataFrame, vec: str = "features", keys=("dataset", "profile_id")) -> DataFrame:
    """One row per cell: ``(*keys, feature, value)``; zeros are kept."""
    return rows.select(*keys, F.posexplode(vec).alias("feature", "value")).withColumn(
        "feature", F.col("feature").cast("int")
    )
