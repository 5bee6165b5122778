"""Approximate aggregates against exact counts and ranks."""

import math

import numpy as np
from pyspark.sql import functions as F

from lowrank.plans import dense
from lowrank.sources.profiles import upsert_profiles, valid_profiles


def test_distinct_specimens_within_five_percent(spark, sf001):
    exact = {r.dataset: (r.n, r.k) for r in upsert_profiles(spark, sf001).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("sample_code").alias("k")).collect()}
    got = {r.dataset: r for r in dense.approx_distinct_samples(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for name, (n, k) in exact.items():
        assert got[name].n_profiles == n
        assert abs(got[name].approx_samples - k) <= 0.05 * k


def test_quantiles_are_values_near_the_requested_rank(spark, sf001):
    values = {}
    for r in valid_profiles(spark, sf001).select("dataset", "features").collect():
        values.setdefault(r.dataset, []).append(r.features)
    for r in dense.approx_feature_quantiles(spark, sf001).collect():
        col = np.sort(np.array(values[r.dataset])[:, r.feature])
        n = col.size
        assert r.n_rows == n and r.p01 <= r.p50 <= r.p99
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = np.searchsorted(col, v, side="left") + 1
            hi = np.searchsorted(col, v, side="right")
            assert hi >= lo, "the estimate must be an actual value of the feature"
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n
