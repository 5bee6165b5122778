"""The EM fit of short, wide matrices, whose N rows are fewer than their D columns.

After one step the components lie in the space of the centred rows: ``C = Ycᵀ·W`` with ``W`` N×d. Every number of a
step then follows from the N×N products of rows ``K = Yc·Ycᵀ``::

    CᵀC = WᵀKW     X = K·W·M⁻¹     W′ = X·B⁻¹     tr(C′ᵀA) = tr(W′ᵀ·K·X)

so no D×D matrix is built at any width, and no step reads the columns again. The matrix is turned round in blocks of
columns: each column becomes one vector of its N centred cells, its d loadings at the start and its mean. One moments pass over these
vectors gives ``K``, ``Yc·C₀``, ``C₀ᵀC₀`` and ``Yc·μ`` together; a grouped task for each dataset runs the steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.arrays import row_major_to_columns, times_columns
from lowrank.operators.em import CAP, CONVERGED, SEED, SINGULAR, Fit, SingularStep, _inverse
from lowrank.operators.moments import moments
from lowrank.session import materialize

#: Cells of one block of columns; a block is turned round in one task.
BLOCK_CELLS = 1 << 20

_PART = "dataset string, block long, row_no long, part array<double>"
_FIT = (
    "dataset string, dim int, n_rows bigint, n_features bigint, iterations int, status string, noise_var double, "
    "frob_sq double, weights array<double>, reduced array<array<double>>, trace_ss array<double>, trace_dc array<double>, "
    "trace_dss array<double>"
)


class ShortFit(NamedTuple):
    """Fitted datasets (one row each), their components (dataset, feature, loadings) and reduced rows (dataset, row_no, reduced)."""

    fits: DataFrame
    components: DataFrame
    reduced: DataFrame


def run_em_rows(products: np.ndarray, n_rows: int, dim: int, n_features: int, noise_var: float, max_steps: int,
                tol: float) -> tuple[Fit, np.ndarray | None]:
    """Run the recurrence on sums over all columns of products of (start loadings, centred cells).

    Returns the fit, with ``Yc·C`` as its components, and ``W``; without a finished step there is no ``W``.
    """
    start, gram = slice(0, dim), products[dim : dim + n_rows, dim : dim + n_rows]
    ctc, scores = products[start, start], products[dim : dim + n_rows, start]
    frob_sq = float(np.trace(gram))
    fit, weights = Fit(scores, float(noise_var)), None
    for _ in range(max(0, int(max_steps))):
        try:
            m_inv = _inverse(ctc + fit.noise_var * np.eye(dim))
            x = fit.components @ m_inv
            new = x @ _inverse(x.T @ x + fit.noise_var * m_inv)
            new_scores = gram @ new
            new_noise = float((frob_sq - np.trace(new_scores.T @ x)) / (n_rows * n_features))
            if not (np.isfinite(new_scores).all() and np.isfinite(new_noise)):
                raise SingularStep("non-finite state")
        except SingularStep:
            fit.status = SINGULAR
            return fit, weights
        new_ctc = new.T @ new_scores
        if weights is None:
            change = np.trace(new_ctc) - 2 * np.sum(new * scores) + np.trace(ctc)
        else:
            change = np.sum((new - weights) * (new_scores - fit.components))
        delta_c, delta_ss = float(np.sqrt(max(change, 0.0))), abs(new_noise - fit.noise_var)
        fit.components, fit.noise_var, weights, ctc = new_scores, new_noise, new, new_ctc
        fit.iterations += 1
        fit.trace.append((new_noise, delta_c, delta_ss))
        if delta_c < tol and delta_ss < tol:
            fit.status = CONVERGED
            return fit, weights
    fit.status = CAP
    return fit, weights


def _start_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeded start as further rows of the matrix, numbered -d to -1, a block of columns at a time.

    The start is one stream of random numbers, so one task draws it; it holds a block only. Block -1 has the noise variance.
    """
    for batch in batches:
        for run in batch.to_pylist():
            state, dim = np.random.RandomState(SEED), run["dim"]
            for block, first in enumerate(range(0, run["n_features"], run["width"])):
                drawn = state.normal(size=(min(run["width"], run["n_features"] - first), dim))
                yield pa.RecordBatch.from_pydict({
                    "dataset": [run["dataset"]] * dim, "block": [block] * dim, "row_no": list(range(-dim, 0)), "part": list(drawn.T)})
            yield pa.RecordBatch.from_pydict(
                {"dataset": [run["dataset"]], "block": [-1], "row_no": [0], "part": [np.array([state.normal()])]})


def _turn(table: pa.Table) -> pa.Table:
    """The columns of one block: start loadings, centred cells and mean of each."""
    table = table.sort_by("row_no")
    first = int(np.count_nonzero(table["row_no"].to_numpy() < 0))
    parts = table["part"].combine_chunks()
    cells = parts.flatten().to_numpy().reshape(len(parts), -1).astype(np.float64)
    means = cells[first:].mean(axis=0)
    cells[first:] -= means
    vectors = np.vstack((cells, means)).T
    count, size = vectors.shape
    flat = pa.array(np.ascontiguousarray(vectors).ravel())
    return pa.table({
        "dataset": pa.array([table["dataset"][0].as_py()] * count), "block": pa.array([table["block"][0].as_py()] * count, pa.int64()),
        "place": pa.array(np.arange(count)), "vector": pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, size, dtype=np.int32), flat)})


def _fit(table: pa.Table) -> pa.Table:
    (run,) = table.to_pylist()
    size, dim, n_rows = len(run["mean"]), run["dim"], run["n_rows"]
    mean = np.array(run["mean"])
    products = np.array(run["scatter"]).reshape(size, size) + run["n"] * np.outer(mean, mean)
    fit, weights = run_em_rows(products, n_rows, dim, run["n"], run["noise_var"], run["max_steps"], run["tolerance"])
    # y·C = yc·C + μ·C, so nothing of the size of the means is squared.
    offset = products[-1, :dim] if weights is None else products[-1, dim : dim + n_rows] @ weights
    trace = np.array(fit.trace).reshape(-1, 3)
    row = {
        "dataset": run["dataset"], "dim": dim, "n_rows": n_rows, "n_features": run["n"], "iterations": fit.iterations,
        "status": fit.status, "noise_var": fit.noise_var, "frob_sq": float(np.trace(products[dim:-1, dim:-1])),
        "weights": None if weights is None else weights.ravel().tolist(), "reduced": (fit.components + offset).tolist(),
        "trace_ss": trace[:, 0].tolist(), "trace_dc": trace[:, 1].tolist(), "trace_dss": trace[:, 2].tolist(),
    }
    types = {"dim": pa.int32(), "iterations": pa.int32(), "weights": pa.list_(pa.float64())}
    floats = pa.list_(pa.float64())
    return pa.table({k: pa.array([v], types.get(k) or (floats if k.startswith("trace") else None)) for k, v in row.items()})


def fit_short(rows: DataFrame, params: DataFrame, vec: str = "values") -> ShortFit:
    """Fit short, wide matrices.

    ``rows`` holds ``dataset``, ``row_no`` (1 to N in each dataset) and the array ``vec``; ``params`` holds ``dataset, n_rows,
    n_features, dim, max_steps, tolerance``, one row per dataset. A task needs room for (N + d)² numbers.
    """
    rows = rows.select("dataset", "row_no", F.col(vec).alias("part"))
    runs = params.withColumn("width", F.greatest(F.lit(1), F.floor(F.lit(BLOCK_CELLS) / (F.col("n_rows") + F.col("dim")))))
    start = materialize(runs.select("dataset", "n_features", "dim", "width").mapInArrow(_start_parts, _PART))
    blocks = F.sequence(F.lit(0), F.floor((F.size("part") - 1) / F.col("width")).cast("int"))
    parts = rows.join(F.broadcast(runs.select("dataset", "width")), "dataset").select(
        "dataset", "row_no", F.posexplode(F.transform(
            blocks, lambda b: F.slice("part", (b * F.col("width") + 1).cast("int"), F.col("width").cast("int")))).alias("block", "part"))
    parts = parts.select("dataset", F.col("block").cast("long").alias("block"), "row_no", "part").unionByName(start.filter("block >= 0"))
    columns = materialize(parts.groupBy("dataset", "block").applyInArrow(
        _turn, "dataset string, block long, place long, vector array<double>"))

    noise = start.filter("block = -1").select("dataset", F.col("part")[0].alias("noise_var"))
    sums = moments(columns, vec="vector").join(params.drop("n_features"), "dataset").join(noise, "dataset")
    fits = materialize(sums.groupBy("dataset").applyInArrow(_fit, _FIT))

    models = fits.join(runs.select("dataset", "width"), "dataset").select(
        "dataset", "dim", "n_rows", "width",
        F.when(F.col("weights").isNotNull(), row_major_to_columns("weights", "dim")).alias("weights"))
    cells = F.slice("vector", F.col("dim") + 1, F.col("n_rows").cast("int"))
    loadings = F.when(F.col("weights").isNull(), F.slice("vector", 1, F.col("dim"))).otherwise(times_columns(cells, "weights"))
    components = columns.join(F.broadcast(models), "dataset").select(
        "dataset", (F.col("block") * F.col("width") + F.col("place")).alias("feature"), loadings.alias("loadings"))
    reduced = fits.select("dataset", F.posexplode("reduced").alias("row_no", "reduced"))
    return ShortFit(fits, components, reduced.withColumn("row_no", (F.col("row_no") + 1).cast("long")))
