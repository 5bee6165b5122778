"""Streams over deliveries split into many files, stopped and restarted, replayed."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lowrank.plans import dense
from lowrank.sources.profiles import upsert_profiles, valid_profiles
from lowrank.sources.tables import LAYOUT_ROWS, catalogue
from lowrank.streaming.ingest import current_table, run_ingest, stream_moments, arrival_counts
from lowrank.operators.moments import moments


@pytest.fixture(scope="module")
def deliveries(sf0001):
    """The profiles table cut into 6 files in shuffled order, with some files repeated."""
    src = tempfile.mkdtemp(prefix="lowrank-deliveries-")
    t = pq.read_table(os.path.join(sf0001, "profiles.parquet"))
    order = np.random.default_rng(5).permutation(t.num_rows)
    t = t.take(order)
    cuts = np.linspace(0, t.num_rows, 7).astype(int)
    for i in range(6):
        pq.write_table(t.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(src, f"part-{i}.parquet"))
    # An exact re-delivery of a whole file.
    pq.write_table(t.slice(cuts[2], cuts[3] - cuts[2]), os.path.join(src, "part-9.parquet"))
    return src


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_stream_equals_batch_after_stop_and_restart(spark, sf0001, deliveries):
    root = tempfile.mkdtemp(prefix="lowrank-stream-")
    cat = catalogue(spark, sf0001, LAYOUT_ROWS)
    staged = tempfile.mkdtemp(prefix="lowrank-staged-")
    files = sorted(os.listdir(deliveries))
    # First run sees half of the files, one per micro-batch; the stream then stops.
    for f in files[:3]:
        os.link(os.path.join(deliveries, f), os.path.join(staged, f))
    run_ingest(spark, staged, root, cat, max_files_per_trigger=1)
    for f in files[3:]:
        os.link(os.path.join(deliveries, f), os.path.join(staged, f))
    run_ingest(spark, staged, root, cat, max_files_per_trigger=2)
    # A third run finds nothing new and changes nothing.
    run_ingest(spark, staged, root, cat)

    got = _rows(current_table(spark, root), "profile_id")
    want = _rows(upsert_profiles(spark, sf0001), "profile_id")
    assert got.keys() == want.keys()
    for k in want:
        assert got[k]["received_at"] == want[k]["received_at"]
        assert got[k]["features"] == want[k]["features"]

    mom = _rows(stream_moments(spark, root), "dataset")
    ref = _rows(moments(valid_profiles(spark, sf0001).select("dataset", "features")), "dataset")
    assert mom.keys() == ref.keys()
    for k in ref:
        assert mom[k]["n"] == ref[k]["n"]
        assert np.allclose(mom[k]["mean"], ref[k]["mean"], rtol=1e-9, atol=1e-9)
        scale = max(1.0, float(np.abs(ref[k]["scatter"]).max()))
        assert np.allclose(mom[k]["scatter"], ref[k]["scatter"], rtol=1e-7, atol=1e-9 * scale)

    arr = {(r.dataset, r.day): (r.on_time, r.late) for r in arrival_counts(spark, root).collect()}
    raw = spark.read.parquet(os.path.join(sf0001, "profiles.parquet")).dropDuplicates(["profile_id", "received_at"])
    late = F.col("received_at") > F.col("measured_at") + F.expr("INTERVAL 7 DAYS")
    day = F.to_date(F.col("measured_at"))
    exp = {(r.dataset, r.day): (r.a, r.b) for r in raw.groupBy("dataset", day.alias("day")).agg(
        F.count(F.when(~late, 1)).alias("a"), F.count(F.when(late, 1)).alias("b")).collect()}
    assert arr == exp


def test_stream_refit_equals_batch_fit(spark, sf0001):
    from lowrank.streaming.queries import stream_scatter_refit

    got = _rows(stream_scatter_refit(spark, sf0001), "dataset")
    want = _rows(dense.fit_profiles_models(spark, sf0001), "dataset")
    assert got.keys() == want.keys()
    for k in want:
        assert got[k]["iterations"] == want[k]["iterations"]
        assert got[k]["status"] == want[k]["status"]
        assert got[k]["noise_var"] == pytest.approx(want[k]["noise_var"], rel=1e-6)


def test_stream_projection_equals_batch(spark, sf0001):
    from lowrank.streaming.queries import stream_project_profiles

    got = _rows(stream_project_profiles(spark, sf0001), "profile_id")
    want = _rows(dense.project_rows(spark, sf0001), "profile_id")
    assert got.keys() == want.keys()
    for k in want:
        assert np.allclose(got[k]["reduced"], want[k]["reduced"], rtol=1e-12)
