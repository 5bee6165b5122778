"""The EM fit: exact hand-worked step, seeded start, brute force and invariance laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lowrank.operators.em import fit_on_moments, run_em_scatter, seeded_start
from lowrank.operators.moments import moments
from lowrank.plans import dense
from lowrank.plans.shared import embedding_rows, fit_single
from lowrank.sources.profiles import valid_profiles


def _frame(spark, rows, key="m", parts=1):
    return spark.createDataFrame([(key, [float(v) for v in r]) for r in rows],
                                 "dataset string, features array<double>").repartition(parts)


def test_one_exact_step(spark):
    y = [[3, 1], [1, 1], [2, 3], [2, -1]]
    mom = moments(_frame(spark, y)).collect()[0]
    assert mom.n == 4 and mom.mean == [2.0, 1.0]
    g = np.array(mom.scatter).reshape(2, 2)
    assert np.allclose(g, [[2, 0], [0, 8]])
    fit = run_em_scatter(4, g, np.array([[1.0], [1.0]]), 2.0, 1, 0.0)
    assert np.allclose(fit.components.ravel(), [4 / 9, 16 / 9])
    assert fit.noise_var == pytest.approx(7 / 9)
    z = np.array(y, dtype=float) @ fit.components
    assert np.allclose(z.ravel(), [28 / 9, 20 / 9, 56 / 9, -8 / 9])


def test_building_moments_runs_nothing(spark):
    rows = _frame(spark, [[3, 1], [1, 1], [2, 3]], parts=3).groupBy("dataset", "features").count()
    spark.sparkContext.setJobGroup("build-moments", "build only")
    mom = moments(rows)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("build-moments")
    assert mom.collect()[0].n == 3
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("build-moments")


def test_seeded_start_stream():
    c, ss = seeded_start(3, 2)
    assert np.allclose(c.ravel()[:3], [0.49671415, -0.13826430, 0.64768854])
    assert ss == pytest.approx(1.579213, abs=1e-6)
    assert seeded_start(9, 2)[1] == pytest.approx(-0.908024, abs=1e-6)
    assert seeded_start(64, 3)[1] == pytest.approx(0.214094, abs=1e-6)


def fixed_start(d_rows, d):
    return np.array([[(((i + 1) * (2 * k + 3) * 7) % 23 - 11) / 10 for k in range(d)] for i in range(d_rows)])


def test_embeddings_five_steps(spark, sf001):
    fit = fit_single(embedding_rows(spark, sf001), 2, max_iters=5, tol=0.0,
                     start_loadings=fixed_start(64, 2).ravel(), start_noise_var=1.0).collect()[0]
    assert fit.noise_var == pytest.approx(0.014821913, abs=1e-9)
    assert fit.loadings[:2] == pytest.approx([0.496442, -0.519457], abs=1e-6)
    assert fit.frob_sq == pytest.approx(498.801708, abs=1e-6)


def brute_force(y, d, max_iters, tol):
    """Row-by-row statement of the recurrence, as a test-only reference."""
    n, dd = y.shape
    c, ss = seeded_start(dd, d)
    mu = y.mean(axis=0)
    f = sum(float(np.dot(r - mu, r - mu)) for r in y)
    steps = 0
    for _ in range(max_iters):
        m_inv = np.linalg.inv(c.T @ c + ss * np.eye(d))
        p = c @ m_inv
        a = np.zeros((dd, d))
        xtx = np.zeros((d, d))
        for r in y:
            x = (r - mu) @ p
            a += np.outer(r - mu, x)
            xtx += np.outer(x, x)
        b = xtx + ss * m_inv
        c_new = a @ np.linalg.inv(b)
        ss3 = sum(float(((r - mu) @ p) @ (c_new.T @ r)) for r in y)
        ss2 = float(np.trace(b @ c_new.T @ c_new))
        ss_new = (f + ss2 - 2 * ss3) / (n * dd)
        dc, dss = np.linalg.norm(c_new - c), abs(ss_new - ss)
        c, ss, steps = c_new, ss_new, steps + 1
        if dc < tol and dss < tol:
            break
    return c, ss, steps


def test_profile_fits_match_brute_force(spark, sf0001):
    fits = {r.dataset: r for r in dense.fit_profiles(spark, sf0001).collect()}
    rows = valid_profiles(spark, sf0001).select("dataset", "features", "target_dim", "max_iters", "tolerance")
    for name in ["mx-tiny-03", "mx-vib-16", "mx-clin-08"]:
        sub = rows.filter(F.col("dataset") == name).collect()
        y = np.array([r.features for r in sub])
        c, ss, steps = brute_force(y, sub[0].target_dim, sub[0].max_iters, sub[0].tolerance)
        got = fits[name]
        assert got.iterations == steps
        assert got.noise_var == pytest.approx(ss, rel=1e-6, abs=1e-9)
        assert np.allclose(np.array(got.loadings).reshape(c.shape), c, rtol=1e-5, atol=1e-7)


def test_partitioning_and_shift_do_not_change_the_fit(spark):
    rng = np.random.default_rng(7)
    basis = rng.normal(size=(3, 6))
    y = rng.normal(size=(400, 3)) @ basis * 5 + rng.normal(scale=0.1, size=(400, 6)) + 3.0
    one = moments(_frame(spark, y, parts=1)).collect()[0]
    many = moments(_frame(spark, y, parts=37)).collect()[0]
    shifted = moments(_frame(spark, y + 1e6, parts=9)).collect()[0]
    g1, g2, g3 = (np.array(m.scatter).reshape(6, 6) for m in (one, many, shifted))
    assert np.allclose(g1, g2, rtol=1e-10)
    assert np.allclose(g1, g3, rtol=1e-6)
    c0, ss0 = seeded_start(6, 3)
    f1 = run_em_scatter(400, g1, c0, ss0, 50, 1e-4)
    f3 = run_em_scatter(400, g3, c0, ss0, 50, 1e-4)
    assert f1.iterations == f3.iterations
    assert f1.noise_var == pytest.approx(f3.noise_var, rel=1e-5)


def test_planted_subspace_is_recovered(spark):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(12, 3)))[0]
    y = rng.normal(size=(2000, 3)) * [10, 7, 5] @ basis.T + rng.normal(scale=0.05, size=(2000, 12)) + 4
    mom = moments(_frame(spark, y, parts=4))
    runs = mom.select("dataset", F.lit(3).alias("dim"), "n", "mean", "scatter",
                      F.lit(2000).alias("max_steps"), F.lit(1e-10).alias("tolerance"))
    fit = fit_on_moments(runs).collect()[0]
    q = np.linalg.qr(np.array(fit.loadings).reshape(12, 3))[0]
    s = np.linalg.svd(q.T @ basis, compute_uv=False)
    assert s.min() > 0.999


def test_zero_cap_keeps_the_start(spark):
    mom = moments(_frame(spark, [[1, 2], [3, 5], [0, 1]]))
    runs = mom.select("dataset", F.lit(1).alias("dim"), "n", "mean", "scatter",
                      F.lit(0).alias("max_steps"), F.lit(1e-4).alias("tolerance"))
    fit = fit_on_moments(runs).collect()[0]
    c0, ss0 = seeded_start(2, 1)
    assert fit.iterations == 0 and fit.status == "cap" and fit.trace_ss == []
    assert np.allclose(fit.loadings, c0.ravel()) and fit.noise_var == ss0


def test_constant_rows_end_singular(spark):
    mom = moments(_frame(spark, [[1, 1], [1, 1], [1, 1]]))
    runs = mom.select("dataset", F.lit(1).alias("dim"), "n", "mean", "scatter",
                      F.lit(10).alias("max_steps"), F.lit(-1.0).alias("tolerance"))
    fit = fit_on_moments(runs).collect()[0]
    assert fit.status == "singular" and fit.iterations == 1


def test_scores_sum_to_zero_and_ss3_law(spark, sf001):
    scores = dense.latent_scores(spark, sf001)
    sums = scores.select("dataset", F.posexplode("scores").alias("k", "v")).groupBy("dataset", "k").agg(
        F.sum("v").alias("s"), F.max(F.abs("v")).alias("m"), F.count("v").alias("n")
    ).collect()
    for r in sums:
        assert abs(r.s) <= 1e-8 * r.m * r.n
    ss3 = {r.dataset: r.ss3 for r in dense.reconstruction_term(spark, sf001).collect()}
    a = dense.latent_cross_product(spark, sf001)
    step = dense.em_step_from_state(spark, sf001)
    tr = {r.dataset: r.t for r in a.join(step, ["dataset", "feature", "component"]).groupBy("dataset").agg(
        F.sum(F.col("value") * F.col("loading")).alias("t")).collect()}
    assert ss3.keys() == tr.keys() and ss3
    for k in ss3:
        assert ss3[k] == pytest.approx(tr[k], rel=1e-6)


def test_reconstruction_r2_at_most_one(spark, sf001):
    for r in dense.reconstruction_r2(spark, sf001).collect():
        assert r.r2 is None or r.r2 <= 1 + 1e-12


def test_wide_path_matches_scatter_path(spark, sf0001, monkeypatch):
    want = {r.dataset: r for r in dense.fit_profiles(spark, sf0001).collect()}
    monkeypatch.setattr(dense, "SCATTER_MAX_WIDTH", 10)
    got = {r.dataset: r for r in dense.fit_profiles(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    wide = [k for k in want if want[k].n_features > 10]
    assert wide
    for k in wide:
        g, w = got[k], want[k]
        assert (g.iterations, g.status, g.n_rows) == (w.iterations, w.status, w.n_rows)
        # ss′ is a difference of near-equal sums; compare it on the scale of F / (N·D).
        scale = w.frob_sq / (w.n_rows * w.n_features)
        assert g.noise_var == pytest.approx(w.noise_var, rel=1e-6, abs=1e-9 * scale)
        assert g.frob_sq == pytest.approx(w.frob_sq, rel=1e-9)
        assert np.allclose(g.loadings, w.loadings, rtol=1e-5, atol=1e-6 * max(1.0, np.abs(w.loadings).max()))


def test_principal_subspace_within_one_degree_where_gapped(spark, sf001):
    basis = {}
    for r in dense.principal_subspace(spark, sf001).collect():
        basis.setdefault(r.dataset, {})[(r.feature, r.component)] = r.basis
    mom = {r.dataset: r for r in dense.profile_moments(spark, sf001).collect()}
    dims = {r.dataset: r.dim for r in dense.fit_profiles_models(spark, sf001).collect()}
    checked = 0
    for name, cells in basis.items():
        d, n_feat = dims[name], len(mom[name].mean)
        b = np.zeros((n_feat, d))
        for (i, k), v in cells.items():
            b[i, k] = v
        assert np.allclose(b.T @ b, np.eye(d), atol=1e-8)
        g = np.array(mom[name].scatter).reshape(n_feat, n_feat)
        vals, vecs = np.linalg.eigh(g)
        order = np.argsort(vals)[::-1]
        vals, vecs = vals[order], vecs[:, order]
        if d < n_feat and vals[d - 1] >= 1.5 * vals[d]:
            cos = np.linalg.svd(b.T @ vecs[:, :d], compute_uv=False).min()
            assert np.degrees(np.arccos(min(1.0, cos))) <= 1.0, name
            checked += 1
    assert checked > 0


def test_empty_partitions_change_nothing(spark):
    y = [[1.0, 2.0, 0.5], [3.0, -1.0, 2.0], [0.0, 4.0, 1.0]]
    one = moments(_frame(spark, y, parts=1)).collect()[0]
    sparse_parts = moments(_frame(spark, y, parts=16)).collect()[0]
    assert one.n == sparse_parts.n == 3
    assert np.allclose(one.scatter, sparse_parts.scatter, rtol=1e-12, atol=1e-12)


def test_dim_sweep_wide_datasets_take_the_iterative_path(spark, sf0001, monkeypatch):
    want = {(r.dataset, r.dim): r for r in dense.dim_sweep(spark, sf0001).collect()}
    monkeypatch.setattr(dense, "SCATTER_MAX_WIDTH", 100)
    got = {(r.dataset, r.dim): r for r in dense.dim_sweep(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    from lowrank.sources.profiles import validate_profiles

    n_valid = {r.dataset: r.n_valid for r in validate_profiles(spark, sf0001).collect()}
    compared = 0
    for k, w in want.items():
        # With d at or above the centred rank bound n − 1 the fit is degenerate: whether M or
        # B tests singular then depends on rounding, which differs between the two paths.
        if k[1] >= n_valid[k[0]] - 1:
            continue
        g = got[k]
        assert (g.iterations, g.status) == (w.iterations, w.status), k
        assert g.noise_var == pytest.approx(w.noise_var, rel=1e-6, abs=1e-9), k
        compared += 1
    assert compared > 0
