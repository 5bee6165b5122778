"""Filled cells and recovered classes against their definitions."""

from collections import Counter

import numpy as np
from lowrank.operators.completion import complete_rows, fill_missing
from lowrank.plans import dense, labels


def test_cells_that_the_model_explains_come_back(spark, monkeypatch):
    monkeypatch.setattr("lowrank.operators.completion.GROUP_ROWS", 7)
    rng = np.random.default_rng(4)
    c, mean = rng.normal(size=(6, 2)), rng.normal(size=6) * 10
    whole = mean + rng.normal(size=(40, 2)) @ c.T
    cut = [[None if (i + j) % 5 == 0 else float("nan") if (i * j) % 11 == 7 else float(v) for j, v in enumerate(row)] for i, row in enumerate(whole)]
    rows = spark.createDataFrame([("a", i, r) for i, r in enumerate(cut)] + [("a", 99, [None, float("inf")] * 3), ("b", 5, [None])],
                                 "dataset string, profile_id long, features array<double>")
    fits = spark.createDataFrame([("a", mean.tolist(), c.ravel().tolist(), 1e-12)],
                                 "dataset string, means array<double>, loadings array<double>, noise_var double")
    got = {r.profile_id: r for r in complete_rows(rows, fits).collect()}
    assert set(got) == {*range(40), 99}
    assert np.allclose([got[i].features for i in range(40)], whole, atol=1e-6)
    for i, row in enumerate(cut):
        good = [v is not None and v == v for v in row]
        assert got[i].n_filled == 6 - sum(good)
        assert [v for v, g in zip(got[i].features, good) if g] == [v for v, g in zip(row, good) if g]
    assert got[99].features == mean.tolist() and got[99].n_filled == 6


def test_singular_system_takes_the_shortest_solution():
    components = np.array([[1.0, 1.0], [2.0, 2.0], [3.0, 0.0]])
    out = fill_missing(np.array([[2.0, 4.0, np.nan], [np.nan] * 3]), np.zeros(3), components, 0.0)
    assert np.allclose(out, [[2, 4, 3], [0, 0, 0]])


def test_recovered_classes(spark, sf0001):
    reduced = {r.profile_id: r for r in dense.reduce_profiles(spark, sf0001).collect()}
    coded = [(reduced[r.profile_id], r.class_code) for r in labels.encode_labels(spark, sf0001).collect()
             if r.class_code is not None and r.profile_id in reduced]
    groups, want = {}, Counter()
    for r, code in coded:
        groups.setdefault(r.dataset, {}).setdefault(code, []).append(r.reduced)
    centres = {name: {code: np.mean(rows, axis=0) for code, rows in sorted(own.items())} for name, own in groups.items()}
    for r, code in coded:
        own = centres[r.dataset]
        want[r.dataset, code, min(own, key=lambda k: (((np.array(r.reduced) - own[k]) ** 2).sum(), k))] += 1
    got = {tuple(r)[:3]: r.n_rows for r in labels.class_recovery(spark, sf0001).collect()}
    assert got == want
