"""Missing cells filled from a fitted model.

For a row with the known cells ``K`` the model's posterior mean is ``x = (C_KᵀC_K + ss·I)⁻¹·C_Kᵀ(y_K − μ_K)``; a missing
cell ``j`` becomes ``μⱼ + Cⱼ·x``. Rows that miss the same cells share one small solve.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are completed together; a large dataset is dealt over many tasks.
GROUP_ROWS = 10_000

_COMPLETED = "dataset string, profile_id long, n_filled int, features array<double>"


def fill_missing(cells: np.ndarray, means: np.ndarray, components: np.ndarray, noise_var: float) -> np.ndarray:
    """The rows ``cells`` with every value that is not finite replaced; the others stay as they are."""
    known = np.isfinite(cells)
    out = cells.copy()
    patterns, which = np.unique(known, axis=0, return_inverse=True)
    for number, have in enumerate(patterns):
        rows = np.flatnonzero(which.ravel() == number)
        c = components[have]
        normal = c.T @ c + noise_var * np.eye(c.shape[1])
        right = c.T @ (cells[np.ix_(rows, have)] - means[have]).T
        # A singular system has many solutions; least squares takes the shortest.
        full = np.linalg.matrix_rank(normal) == len(normal)
        x = np.linalg.solve(normal, right) if full else np.linalg.lstsq(normal, right)[0]
        out[np.ix_(rows, ~have)] = means[~have] + (components[~have] @ x).T
    return out


def _complete(rows: pa.Table, models: pa.Table) -> pa.Table:
    schema = pa.schema([("dataset", pa.string()), ("profile_id", pa.int64()), ("n_filled", pa.int32()), ("features", pa.list_(pa.float64()))])
    if not len(rows) or not len(models):
        return schema.empty_table()
    model = models.to_pylist()[0]
    means = np.array(model["means"])
    features = rows["features"].combine_chunks()
    cells = np.array(features.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(rows), len(means))
    filled = fill_missing(cells, means, np.array(model["loadings"]).reshape(len(means), -1), model["noise_var"])
    flat = pa.array(filled.ravel())
    lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(means), dtype=np.int32), flat)
    missing = pa.array((~np.isfinite(cells)).sum(axis=1).astype(np.int32))
    return pa.table([rows["dataset"], rows["profile_id"], missing, lists], schema=schema)


def complete_rows(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """``rows`` (dataset, profile_id, features of the fitted width) with null, NaN and infinite cells filled.

    Adds ``n_filled``, the number of these cells. Rows of datasets without a fit are left out. ``rows`` are read twice.
    """
    rows = rows.select("dataset", "profile_id", "features")
    groups = rows.groupBy("dataset").agg(F.floor(F.count("*") / GROUP_ROWS + 1).alias("groups"))
    models = fits.join(groups, "dataset").select(
        "dataset", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"), "means", "loadings", "noise_var")
    dealt = rows.join(F.broadcast(groups), "dataset").select(
        "dataset", F.pmod(F.xxhash64("profile_id"), "groups").alias("group"), "profile_id", "features")
    keys = ["dataset", "group"]
    return dealt.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInArrow(_complete, _COMPLETED)
