"""Sparse jobs against their dense equivalents, and the shape of the physical plans."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from lowrank.operators.em import fit_on_moments
from lowrank.operators.moments import moments
from lowrank.plans import dense
from lowrank.sources import cells
from lowrank.sources.tables import catalogue


def test_sparse_frobenius_equals_dense(spark, odd):
    dense_rows = cells.cells_to_dense_rows(spark, odd)
    mom = {r.dataset: r for r in moments(dense_rows.select("dataset", "features")).collect()}
    sp = {r.dataset: r for r in cells.sparse_centered_frobenius(spark, odd).collect()}
    for name, m in mom.items():
        g = np.array(m.scatter).reshape(len(m.mean), len(m.mean))
        assert sp[name].n_rows == m.n
        assert sp[name].frob_sq == pytest.approx(float(np.trace(g)), rel=1e-9)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_needs_no_shuffle_of_rows(spark, sf001):
    plan = _plan(dense.project_rows(spark, sf001))
    # Rows are shuffled once, by profile_id, to pick current versions; models reach them
    # through broadcast joins only.
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "BroadcastHashJoin" in plan
    row_shuffles = [line for line in plan.splitlines()
                    if "Exchange hashpartitioning(profile_id" in line]
    assert len(row_shuffles) == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(dense.profile_moments(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "profiles" in line]
    assert scans
    for s in scans:
        assert "comment" not in s and "source_file" not in s


def test_fit_reads_rows_once_whatever_the_cap(spark, sf001):
    mom = dense.profile_moments(spark, sf001)
    cat = catalogue(spark, sf001, "rows").withColumn("max_iters", F.lit(500))
    plan = _plan(fit_on_moments(dense.fit_runs(mom, cat)))
    assert sum("FileScan parquet" in line and "profiles" in line for line in plan.splitlines()) == 1
