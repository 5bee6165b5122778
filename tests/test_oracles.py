"""Spark jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from lowrank.plans import dense, labels, sparse as sparse_plans, states
from lowrank.sources import cells, profiles, text
from lowrank.streaming import ingest, queries as streams

from oracle import compare

CASES = [
    ("upsert", profiles.upsert_profiles, profiles.UPSERT_PROFILES_SQL, ["profile_id"]),
    ("validate", profiles.validate_profiles, profiles.VALIDATE_PROFILES_SQL, ["dataset"]),
    ("quarantine", profiles.profile_quarantine, profiles.PROFILE_QUARANTINE_SQL, ["profile_id"]),
    ("shape", profiles.matrix_shape, profiles.MATRIX_SHAPE_SQL, ["dataset"]),
    ("means", dense.column_means, dense.COLUMN_MEANS_SQL, ["dataset", "feature"]),
    ("summary", dense.feature_summary, dense.FEATURE_SUMMARY_SQL, ["dataset", "feature"]),
    ("frobenius", dense.centered_frobenius, dense.CENTERED_FROBENIUS_SQL, ["dataset"]),
    ("unpivot", dense.unpivot_features, dense.UNPIVOT_FEATURES_SQL, ["profile_id", "feature"]),
    ("latest_state", states.latest_model_state, dense.LATEST_MODEL_STATE_SQL, ["dataset"]),
    ("project", dense.project_rows, dense.PROJECT_ROWS_SQL, ["profile_id"]),
    ("cells_clean", cells.sparse_cells_clean, cells.SPARSE_CELLS_CLEAN_SQL, ["dataset", "row_key", "col_idx"]),
    ("cells_shape", cells.sparse_matrix_shape, cells.SPARSE_MATRIX_SHAPE_SQL, ["dataset"]),
    ("cells_means", cells.sparse_column_means, cells.SPARSE_COLUMN_MEANS_SQL, ["dataset", "col_idx"]),
    ("cells_frob", cells.sparse_centered_frobenius, cells.SPARSE_CENTERED_FROBENIUS_SQL, ["dataset"]),
    ("text_quarantine", text.text_line_quarantine, text.TEXT_LINE_QUARANTINE_SQL, ["path", "line_no"]),
    ("text_rows", text.read_matrix_text, text.READ_MATRIX_TEXT_SQL, ["path", "line_no"]),
    ("encode", labels.encode_labels, labels.ENCODE_LABELS_SQL, ["profile_id"]),
    ("class_counts", labels.class_counts, labels.CLASS_COUNTS_SQL, ["dataset", "class_name"]),
    ("center", dense.center_rows, dense.CENTER_ROWS_SQL, ["profile_id"]),
    ("stream_upsert", streams.stream_upsert_profiles, profiles.UPSERT_PROFILES_SQL, ["profile_id"]),
    ("stream_project", streams.stream_project_profiles, dense.PROJECT_ROWS_SQL, ["profile_id"]),
    ("stream_arrivals", streams.stream_daily_arrivals, ingest.DAILY_ARRIVALS_SQL, ["dataset", "day"]),
    ("stream_moments", streams.stream_dataset_moments, dense.DATASET_MOMENTS_SQL, ["dataset"]),
    ("indexed_sum", labels.indexed_row_sum, labels.INDEXED_ROW_SUM_SQL, ["dataset", "class_code", "feature"]),
    ("dense_cells", cells.cells_to_dense_rows, cells.CELLS_TO_DENSE_ROWS_SQL, ["dataset", "row_key"]),
    ("text_report", text.text_matrix_report, text.TEXT_MATRIX_REPORT_SQL, ["dataset"]),
    ("lineitem_frob", sparse_plans.lineitem_sparse_frobenius, sparse_plans.LINEITEM_SPARSE_FROBENIUS_SQL,
     ["n_rows"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, fn, sql, key):
    folder = request.getfixturevalue(which)
    rel = 1e-6 if name in ("frobenius", "cells_frob", "lineitem_frob", "summary", "stream_moments") else 1e-9
    # Centred values near 0 carry no relative precision: they are compared absolutely, on the
    # scale of the data (the largest feature magnitudes are about 1e6).
    abs_ = 1e-3 if name == "center" else 1e-7
    compare(fn(spark, folder), folder, sql, key, rel=rel, abs_=abs_)
