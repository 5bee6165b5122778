"""Short, wide matrices: the fit from row products against the dense recurrence."""

import numpy as np
import pytest
from lowrank.operators import row_space
from lowrank.operators.em import run_em_scatter, seeded_start


@pytest.mark.parametrize("steps, block", [(40, 1 << 20), (3, 64), (0, 100)])
def test_equal_to_the_dense_fit(spark, monkeypatch, steps, block):
    monkeypatch.setattr(row_space, "BLOCK_CELLS", block)
    rng = np.random.default_rng(5)
    shapes = {"a": (7, 40, 2), "b": (12, 90, 3)}
    matrices = {name: rng.normal(size=(n, 2)) @ rng.normal(size=(2, w)) * 5 + rng.normal(size=(n, w)) + 100
                for name, (n, w, _) in shapes.items()}
    rows = spark.createDataFrame([(name, i + 1, row.tolist()) for name, m in matrices.items() for i, row in enumerate(m)],
                                 "dataset string, row_no long, values array<double>")
    params = spark.createDataFrame([(name, n, w, d, steps, 1e-4) for name, (n, w, d) in shapes.items()],
                                   "dataset string, n_rows int, n_features int, dim int, max_steps int, tolerance double")
    got = row_space.fit_short(rows, params)
    fits = {r.dataset: r for r in got.fits.collect()}
    for name, matrix in matrices.items():
        centred = matrix - matrix.mean(axis=0)
        c, noise = seeded_start(shapes[name][1], shapes[name][2])
        fit = run_em_scatter(len(matrix), centred.T @ centred, c, noise, steps, 1e-4)
        row = fits[name]
        assert (row.iterations, row.status) == (fit.iterations, fit.status)
        assert np.isclose(row.noise_var, fit.noise_var, rtol=1e-9)
        assert np.allclose(np.array([row.trace_ss, row.trace_dc, row.trace_dss]).T, np.array(fit.trace).reshape(-1, 3), rtol=1e-6, atol=1e-9)
        components = sorted((r.feature, r.loadings) for r in got.components.filter(f"dataset = '{name}'").collect())
        assert [i for i, _ in components] == list(range(matrix.shape[1]))
        assert np.allclose([x for _, x in components], fit.components, rtol=1e-7, atol=1e-9)
        reduced = [r.reduced for r in got.reduced.filter(f"dataset = '{name}'").orderBy("row_no").collect()]
        assert np.allclose(reduced, matrix @ fit.components, rtol=1e-8)
