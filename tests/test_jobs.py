"""Publishing, restartable fits, the command line and the ML pipeline wrapper."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline

from lowrank import cli
from lowrank.ml import ProbabilisticPCA
from lowrank.plans import dense
from lowrank.plans.publish import publish_profiles, resume_profile_fits


def test_publish_writes_all_outputs_and_refuses_existing(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="lowrank-pub-"), "run")
    publish_profiles(spark, sf0001, out)
    for part in ("models", "components", "quarantine", "reduced"):
        assert spark.read.parquet(os.path.join(out, part)).count() > 0
    with pytest.raises(FileExistsError):
        publish_profiles(spark, sf0001, out)


def test_interrupted_fit_resumes_to_the_same_result(spark, sf0001):
    state = tempfile.mkdtemp(prefix="lowrank-resume-")
    os.makedirs(os.path.join(state, "moments-0"))  # as a run leaves it that is stopped while writing
    resume_profile_fits(spark, sf0001, state, steps_per_save=20, max_rounds=2)
    part = {r.dataset: r for r in spark.read.parquet(os.path.join(state, "states")).collect()}
    assert part and all(r.iteration <= 100 for r in part.values())
    final = {r.dataset: r for r in resume_profile_fits(spark, sf0001, state, steps_per_save=20).collect()}
    want = {r.dataset: r for r in dense.resume_fit_from_state(spark, sf0001).collect()}
    assert final.keys() == want.keys()
    for k, w in want.items():
        assert final[k].done
        assert final[k].iterations == w.iterations and final[k].status == w.status
        assert final[k].noise_var == pytest.approx(w.noise_var, rel=1e-9)
    # After completion a restart runs no further steps.
    n_saved = spark.read.parquet(os.path.join(state, "states")).count()
    resume_profile_fits(spark, sf0001, state, steps_per_save=20)
    assert spark.read.parquet(os.path.join(state, "states")).count() == n_saved


def test_estimator_in_a_pipeline(spark):
    rng = np.random.default_rng(2)
    y = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 8)) + rng.normal(scale=0.01, size=(200, 8))
    df = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(y)], "id long, features array<double>")
    model = Pipeline(stages=[ProbabilisticPCA(k=3, maxIter=50)]).fit(df)
    out = model.transform(df).orderBy("id").collect()
    c = model.stages[0].components
    assert c.shape == (8, 3)
    assert np.allclose(np.array([r.reduced for r in out]), y @ c)


def test_command_line_arguments():
    a = cli.parse_args(["--input", "in", "--output", "out", "--dim", "2", "--maxIters", "7"])
    assert (a.input, a.output, a.dim, a.maxIters, a.tolerance) == ("in", "out", 2, 7, 1e-4)


def test_catalogue_run_reports_every_dataset(spark, sf0001):
    from lowrank.plans.schedule import fit_all_layouts

    rows = {r.dataset: r for r in fit_all_layouts(spark, sf0001).collect()}
    cat = {r.dataset: r for r in spark.read.parquet(os.path.join(sf0001, "datasets.parquet")).collect()}
    assert rows.keys() == cat.keys()
    for name, r in rows.items():
        ok = 1 <= cat[name].target_dim <= cat[name].n_features
        assert (r.status == "refused") == (not ok or r.n_rows is None)
        if r.status != "refused":
            assert r.layout == cat[name].layout and 0 < r.iterations <= cat[name].max_iters


def test_batch_merge_is_idempotent_and_keeps_newest(spark, sf0001):
    from pyspark.sql import functions as F

    from lowrank.sources.profiles import upsert_profiles
    from lowrank.sources.tables import catalogue
    from lowrank.streaming.ingest import current_table, merge_deliveries

    root = tempfile.mkdtemp(prefix="lowrank-merge-")
    profiles = spark.read.parquet(os.path.join(sf0001, "profiles.parquet"))
    newer = profiles.filter(F.col("batch_no") >= 200)
    older = profiles.filter(F.col("batch_no") < 200)
    cat = catalogue(spark, sf0001, "rows")
    merge_deliveries(newer, root, 0, cat)
    merge_deliveries(older, root, 1, cat)
    merge_deliveries(older, root, 1, cat)
    got = {r.profile_id: r.received_at for r in current_table(spark, root).collect()}
    want = {r.profile_id: r.received_at for r in upsert_profiles(spark, sf0001).collect()}
    assert got == want


def test_estimator_wide_input_takes_the_iterative_path(spark, monkeypatch):
    from lowrank.plans import dense

    rng = np.random.default_rng(4)
    y = rng.normal(size=(50, 2)) @ rng.normal(size=(2, 30)) + rng.normal(scale=0.1, size=(50, 30))
    df = spark.createDataFrame([([float(v) for v in r],) for r in y], "features array<double>")
    narrow = ProbabilisticPCA(k=2, maxIter=20).fit(df)
    monkeypatch.setattr(dense, "SCATTER_MAX_WIDTH", 8)
    wide = ProbabilisticPCA(k=2, maxIter=20).fit(df)
    assert wide.iterations == narrow.iterations and wide.status == narrow.status
    assert np.allclose(wide.components, narrow.components, rtol=1e-6, atol=1e-8)


def test_sparse_trace_ends_at_the_fit(spark, sf0001):
    from lowrank.plans import sparse

    fits = {r.dataset: r for r in sparse.fit_sparse_models(spark, sf0001).collect()}
    trace = sparse.fit_trace_sparse(spark, sf0001).collect()
    for name, f in fits.items():
        steps = sorted((r.iteration, r.noise_var) for r in trace if r.dataset == name)
        assert [i for i, _ in steps] == list(range(1, f.iterations + 1))
        assert steps[-1][1] == pytest.approx(f.noise_var, rel=1e-12)


def test_estimator_rejects_a_bad_k(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([3.0, 5.0],)], "features array<double>")
    for k in (0, 3):
        with pytest.raises(ValueError):
            ProbabilisticPCA(k=k).fit(df)
