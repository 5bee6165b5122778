"""The EM recurrence of probabilistic PCA and its distributed runner on scatter matrices.

One step, from components ``C`` (D×d) and noise variance ``ss``::

    M  = CᵀC + ss·I          P = C·M⁻¹           X = Yc·P
    A  = YcᵀX                B = XᵀX + ss·M⁻¹    (the noise term is added once)
    C′ = A·B⁻¹               ss′ = (F − tr(C′ᵀA)) / (N·D)

with ``Yc`` the centred rows and ``F = ‖Yc‖²``.  The rows enter only through ``N`` and the
centred scatter ``G = YcᵀYc``: ``A = G·P`` and ``XᵀX = Pᵀ·A``.  So once the moments pass has
produced ``(N, G)`` the whole fit needs no further pass over rows, and it runs inside one
grouped task per dataset rather than on the driver.

The stop rule: after a step, ``‖C′ − C‖_F < tol`` and ``|ss′ − ss| < tol`` ends the fit as
``converged``; reaching the step cap ends it as ``cap``; a singular ``M`` or ``B`` or a
non-finite value ends it as ``singular`` and keeps the last finite state.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42

CONVERGED = "converged"
CAP = "cap"
SINGULAR = "singular"


class SingularStep(ArithmeticError):
    """M or B could not be inverted, or the step produced a non-finite value."""


def seeded_start(n_features: int, dim: int, seed: int = SEED):
    """Start state: C filled row by row, then ss, from the legacy Mersenne-Twister normal stream."""
    rs = np.random.RandomState(seed)
    c = rs.normal(loc=0.0, scale=1.0, size=(n_features, dim))
    ss = float(rs.normal(loc=0.0, scale=1.0))
    return c, ss


def _inverse(m: np.ndarray) -> np.ndarray:
    try:
        inv = np.linalg.inv(m)
    except np.linalg.LinAlgError as exc:
        raise SingularStep(str(exc)) from exc
    if not np.isfinite(inv).all():
        raise SingularStep("non-finite inverse")
    return inv


def e_step(c: np.ndarray, ss: float):
    """``M⁻¹`` and ``P = C·M⁻¹`` of the current state."""
    m_inv = _inverse(c.T @ c + ss * np.eye(c.shape[1]))
    return m_inv, c @ m_inv


def m_step(a: np.ndarray, xtx: np.ndarray, m_inv: np.ndarray, ss: float, frob_sq: float,
           n_rows: int, n_features: int):
    """New ``(C′, ss′)`` from the sums ``A = YcᵀX`` and ``XᵀX`` of one pass."""
    b = xtx + ss * m_inv
    c_new = a @ _inverse(b)
    ss_new = float((frob_sq - np.trace(c_new.T @ a)) / (n_rows * n_features))
    if not (np.isfinite(c_new).all() and np.isfinite(ss_new)):
        raise SingularStep("non-finite state")
    return c_new, ss_new


@dataclass
class Fit:
    components: np.ndarray
    noise_var: float
    iterations: int = 0
    status: str = CAP
    trace: list = field(default_factory=list)


def run_em_scatter(n_rows: int, scatter: np.ndarray, c0: np.ndarray, ss0: float,
                   max_steps: int, tol: float) -> Fit:
    """Run the recurrence on ``(N, G)`` for at most ``max_steps`` steps."""
    n_features = scatter.shape[0]
    frob_sq = float(np.trace(scatter))
    fit = Fit(np.array(c0, dtype=np.float64), float(ss0))
    for _ in range(max(0, int(max_steps))):
        c, ss = fit.components, fit.noise_var
        try:
            m_inv, p = e_step(c, ss)
            a = scatter @ p
            c_new, ss_new = m_step(a, p.T @ a, m_inv, ss, frob_sq, n_rows, n_features)
        except SingularStep:
            fit.status = SINGULAR
            return fit
        delta_c = float(np.linalg.norm(c_new - c, ord="fro"))
        delta_ss = abs(ss_new - ss)
        fit.components, fit.noise_var = c_new, ss_new
        fit.iterations += 1
        fit.trace.append((ss_new, delta_c, delta_ss))
        if delta_c < tol and delta_ss < tol:
            fit.status = CONVERGED
            return fit
    fit.status = CAP
    return fit


FIT_DDL = (
    "dataset string, dim int, n_rows bigint, n_features int, start_iteration int, "
    "iterations int, status string, noise_var double, frob_sq double, means array<double>, "
    "loadings array<double>, trace_ss array<double>, trace_dc array<double>, "
    "trace_dss array<double>"
)


def _fit_group(table):
    """Grouped step: fit every run row of the group (one row per dataset and dim)."""
    import pyarrow as pa

    cols = {name: table.column(name) for name in table.column_names}
    out = {name.split()[0]: [] for name in FIT_DDL.split(", ")}
    for i in range(table.num_rows):
        mean = np.asarray(cols["mean"][i].values, dtype=np.float64)
        n_features = mean.size
        scatter = np.asarray(cols["scatter"][i].values, dtype=np.float64).reshape(n_features, n_features)
        dim = int(cols["dim"][i].as_py())
        start_iter = cols["start_iteration"][i].as_py() or 0
        start = cols["start_loadings"][i]
        if start.is_valid:
            c0 = np.asarray(start.values, dtype=np.float64).reshape(n_features, dim)
            ss0 = float(cols["start_noise_var"][i].as_py())
        else:
            c0, ss0 = seeded_start(n_features, dim)
        n = int(cols["n"][i].as_py())
        fit = run_em_scatter(n, scatter, c0, ss0, int(cols["max_steps"][i].as_py()),
                             float(cols["tolerance"][i].as_py()))
        tr = np.asarray(fit.trace, dtype=np.float64).reshape(-1, 3)
        row = {
            "dataset": cols["dataset"][i].as_py(), "dim": dim, "n_rows": n, "n_features": n_features,
            "start_iteration": start_iter, "iterations": start_iter + fit.iterations,
            "status": fit.status, "noise_var": fit.noise_var, "frob_sq": float(np.trace(scatter)),
            "means": mean.tolist(), "loadings": fit.components.ravel().tolist(),
            "trace_ss": tr[:, 0].tolist(), "trace_dc": tr[:, 1].tolist(), "trace_dss": tr[:, 2].tolist(),
        }
        for k, v in row.items():
            out[k].append(v)
    types = {
        "dataset": pa.string(), "dim": pa.int32(), "n_rows": pa.int64(), "n_features": pa.int32(),
        "start_iteration": pa.int32(), "iterations": pa.int32(), "status": pa.string(),
        "noise_var": pa.float64(), "frob_sq": pa.float64(),
    }
    arrays = [pa.array(out[k], types.get(k, pa.list_(pa.float64()))) for k in out]
    return pa.Table.from_arrays(arrays, names=list(out))


def fit_on_moments(runs: DataFrame) -> DataFrame:
    """Fit one model per row of ``runs``, each in a grouped task on executors.

    ``runs`` holds ``dataset, dim, n, mean, scatter, max_steps, tolerance`` and optionally
    ``start_loadings`` (row-major D×d), ``start_noise_var`` and ``start_iteration``; without a
    start state the seeded start is drawn for D×d.  Output columns are ``FIT_DDL``.
    """
    for name, typ in [("start_loadings", "array<double>"), ("start_noise_var", "double"),
                      ("start_iteration", "int")]:
        if name not in runs.columns:
            runs = runs.withColumn(name, F.lit(None).cast(typ))
    runs = runs.select(
        "dataset", F.col("dim").cast("int").alias("dim"), "n", "mean", "scatter",
        F.col("max_steps").cast("int").alias("max_steps"),
        F.col("tolerance").cast("double").alias("tolerance"),
        "start_loadings", "start_noise_var", "start_iteration",
    )
    return runs.groupBy("dataset", "dim").applyInArrow(_fit_group, FIT_DDL)


def components_long(fits: DataFrame, col: str = "loadings", name: str = "loading") -> DataFrame:
    """Explode row-major loadings into ``(dataset, feature, component, loading)``."""
    return fits.select(
        "dataset", "dim", F.posexplode(col).alias("_pos", name)
    ).select(
        "dataset",
        (F.col("_pos") / F.col("dim")).cast("int").alias("feature"),
        (F.col("_pos") % F.col("dim")).cast("int").alias("component"),
        name,
    )


def trace_long(fits: DataFrame) -> DataFrame:
    """One row per completed step: ``(dataset, iteration, noise_var, delta_c, delta_ss)``."""
    z = F.arrays_zip("trace_ss", "trace_dc", "trace_dss")
    return fits.select("dataset", "start_iteration", F.posexplode(z).alias("_pos", "_t")).select(
        "dataset",
        (F.col("start_iteration") + F.col("_pos") + 1).cast("int").alias("iteration"),
        F.col("_t.trace_ss").alias("noise_var"),
        F.col("_t.trace_dc").alias("delta_c"),
        F.col("_t.trace_dss").alias("delta_ss"),
    )
