"""Spectral checks on scatter matrices, each dataset in its own grouped task.

``principal_subspace`` learns the basis with the EM recurrence itself (whose fixed point spans
the top-d principal subspace) and then orthonormalises the components; it iterates until the
span stops moving rather than until the slowly growing scale of C settles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lowrank.operators.em import SingularStep, e_step, m_step, seeded_start


def _scatter(row) -> np.ndarray:
    mean = np.asarray(row.mean, dtype=np.float64)
    return np.asarray(row.scatter, dtype=np.float64).reshape(mean.size, mean.size)


def leading_eigenvalues(mom: DataFrame, top: int = 10) -> DataFrame:
    """Per dataset: the ``top`` largest eigenvalues of ``S = G/N`` and their share of tr(S)."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples(index=False):
            s = _scatter(r) / float(r.n)
            vals = np.sort(np.linalg.eigvalsh((s + s.T) / 2))[::-1][: min(top, s.shape[0])]
            tr = float(np.trace(s))
            for k, v in enumerate(vals):
                out.append({"dataset": r.dataset, "rank": k + 1, "eigenvalue": float(v),
                            "share": float(v / tr) if tr != 0 else None})
        return pd.DataFrame(out, columns=["dataset", "rank", "eigenvalue", "share"])

    return mom.groupBy("dataset").applyInPandas(
        fn, "dataset string, rank int, eigenvalue double, share double"
    )


def _span_distance(q1: np.ndarray, q2: np.ndarray) -> float:
    """Sine of the largest principal angle between two orthonormal bases."""
    s = np.linalg.svd(q1.T @ q2, compute_uv=False)
    return float(np.sqrt(max(0.0, 1.0 - float(np.min(s)) ** 2)))


def em_subspace(n: int, g: np.ndarray, dim: int, max_steps: int = 20_000,
                span_tol: float = 1e-10) -> np.ndarray:
    """Orthonormal basis of the EM fit's span, iterated until the span is stable."""
    c, ss = seeded_start(g.shape[0], dim)
    frob_sq = float(np.trace(g))
    q_old = np.linalg.qr(c)[0]
    for _ in range(max_steps):
        try:
            m_inv, p = e_step(c, ss)
            a = g @ p
            c, ss = m_step(a, p.T @ a, m_inv, ss, frob_sq, n, g.shape[0])
        except SingularStep:
            break
        q = np.linalg.qr(c)[0]
        if _span_distance(q_old, q) < span_tol:
            q_old = q
            break
        q_old = q
    return q_old


def principal_basis(runs: DataFrame) -> DataFrame:
    """``runs``: ``dataset, dim, n, mean, scatter``; output ``(dataset, feature, component, basis)``."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples(index=False):
            q = em_subspace(int(r.n), _scatter(r), int(r.dim))
            for i in range(q.shape[0]):
                for k in range(q.shape[1]):
                    out.append((r.dataset, i, k, float(q[i, k])))
        return pd.DataFrame(out, columns=["dataset", "feature", "component", "basis"])

    return runs.groupBy("dataset").applyInPandas(
        fn, "dataset string, feature int, component int, basis double"
    )
