"""Jobs over the dense profile datasets: statistics, fits, scoring and reduction.

The fit path makes one pass over the valid current rows (the moments pass), merges the
partial moments inside Spark and runs each dataset's EM recurrence in its own grouped task.
The fitted models are a small table (one row per catalogue dataset), checkpointed once and
broadcast back to the rows for projection, so fitting and reducing read the rows twice
whatever the number of iterations.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.arrays import dot, row_major_to_columns, subtract, times_columns
from lowrank.operators import stats
from lowrank.operators.em import FIT_DDL, components_long, fit_on_moments, trace_long
from lowrank.operators.moments import moments, scatter_long
from lowrank.operators.sparse_em import SparseState, fit_wide, pack_dense_rows
from lowrank.operators.products import outer_products
from lowrank.operators.transforms import (
    center, latent_scores as scores_op, project, reconstruction_error as error_op, standardize,
    unpivot,
)
from lowrank.session import broadcast_if_small, materialize
from lowrank.sources.profiles import CURRENT_ROWS_SQL, valid_profiles, written_valid_profiles
from lowrank.sources.tables import LAYOUT_ROWS, catalogue, dim_ok
from lowrank.plans.states import latest_states

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- statistics

def column_means(spark: SparkSession, folder: str) -> DataFrame:
    return stats.column_means(valid_profiles(spark, folder)).select(
        "dataset", "feature", "n_rows", "mean"
    )


def means_table(rows: DataFrame) -> DataFrame:
    """``(dataset, means)``: the column means of each dataset as one array."""
    return stats.as_arrays(stats.column_means(rows), means="mean")


def center_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = written_valid_profiles(spark, folder)
    return center(rows.select("dataset", "profile_id", "features"), means_table(rows)).select(
        "dataset", "profile_id", "centered"
    )


def centered_frobenius(spark: SparkSession, folder: str) -> DataFrame:
    return stats.centered_frobenius(valid_profiles(spark, folder)).select(
        "dataset", "n_rows", "frob_sq", "frob_norm"
    )


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.feature_summary(valid_profiles(spark, folder)).select(
        "dataset", "feature", "n_rows", "mean", "stddev", "min_value", "max_value"
    )


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    rows = written_valid_profiles(spark, folder)
    st = stats.as_arrays(stats.feature_summary(rows), means="mean", stddevs="stddev")
    return standardize(rows.select("dataset", "profile_id", "features"), st).select(
        "dataset", "profile_id", "scaled"
    )


def profile_moments(spark: SparkSession, folder: str) -> DataFrame:
    """``(dataset, n, mean, scatter)`` of the valid current rows, in one pass."""
    return moments(valid_profiles(spark, folder).select("dataset", "features"))


def scatter_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return scatter_long(profile_moments(spark, folder))


def gram_matrix_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Uncentred ``Σ yᵀy`` per dataset, as ``G + N·μμᵀ`` from the moments pass."""
    mom = profile_moments(spark, folder)
    d = F.size("mean")
    return mom.select(
        "dataset", "n", "mean", d.alias("_d"), F.posexplode("scatter").alias("_pos", "_g")
    ).select(
        "dataset",
        (F.col("_pos") / F.col("_d")).cast("int").alias("i"),
        (F.col("_pos") % F.col("_d")).cast("int").alias("j"),
        (F.col("_g") + F.col("n") * F.col("mean")[(F.col("_pos") / F.col("_d")).cast("int")]
         * F.col("mean")[(F.col("_pos") % F.col("_d")).cast("int")]).alias("value"),
    )


def unpivot_features(spark: SparkSession, folder: str) -> DataFrame:
    return unpivot(valid_profiles(spark, folder)).select("dataset", "profile_id", "feature", "value")


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_quantiles(valid_profiles(spark, folder))


# ---------------------------------------------------------------- fitting

def _fit_ready_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue(spark, folder, LAYOUT_ROWS).filter(dim_ok())


def fit_runs(mom: DataFrame, cat: DataFrame, dim_col: str = "target_dim") -> DataFrame:
    """Join moments with fit parameters; datasets with fewer than 2 rows are not fitted."""
    return mom.filter(F.col("n") >= 2).join(F.broadcast(cat), "dataset").select(
        "dataset", F.col(dim_col).alias("dim"), "n", "mean", "scatter",
        F.col("max_iters").alias("max_steps"), "tolerance",
    )


def log_refusals(spark: SparkSession, folder: str, fits: DataFrame, layout: str) -> None:
    """Warn about catalogue datasets of ``layout`` that the materialized ``fits`` lack."""
    fitted = {r["dataset"] for r in fits.select("dataset").collect()}
    for r in catalogue(spark, folder, layout).select("dataset").collect():
        if r["dataset"] not in fitted:
            log.warning("dataset %s is refused: its target_dim is outside 1..D or it has fewer "
                        "than 2 valid rows", r["dataset"])


# Widths up to which a dataset is fitted from its D×D scatter matrix (one pass over the
# rows); wider datasets run the iterative EM, one pass per step with a D×d model.
SCATTER_MAX_WIDTH = 2048


def fit_profiles(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    """Fitted models of all fit-ready dense datasets (see ``fitted_profiles``).

    Datasets up to ``SCATTER_MAX_WIDTH`` wide are fitted lazily from their scatter matrices;
    wider ones run the iterative EM when this is called, and no D×D matrix is built for them.
    """
    rows = rows if rows is not None else valid_profiles(spark, folder)
    cat = _fit_ready_catalogue(spark, folder)
    wide = [r["dataset"] for r in cat.select("dataset", "n_features").collect()
            if r["n_features"] > SCATTER_MAX_WIDTH]
    narrow_rows = rows.filter(~F.col("dataset").isin(wide)) if wide else rows
    fits = fit_on_moments(fit_runs(moments(narrow_rows.select("dataset", "features")), cat))
    if wide:
        fits = fits.unionByName(fit_wide_dense(spark, rows.filter(F.col("dataset").isin(wide)), cat))
    return fits


def fit_wide_dense(spark: SparkSession, rows: DataFrame, cat: DataFrame) -> DataFrame:
    """Iterative EM for wide dense datasets: column moments in one pass (no D×D matrix), then
    passes over the written rows for each step, whatever the size of the model."""
    diag = {r["dataset"]: r for r in moments(rows.select("dataset", "features"), full=False).collect()}
    params = {r["dataset"]: r for r in cat.collect()}
    states = [
        SparseState(dataset=name, n_rows=int(m["n"]), n_features=len(m["mean"]),
                    dim=int(params[name]["target_dim"]), max_steps=int(params[name]["max_iters"]),
                    tol=float(params[name]["tolerance"]), frob_sq=float(np.sum(m["scatter"])),
                    noise_var=0.0)
        for name, m in diag.items() if m["n"] >= 2
    ]
    ddl = FIT_DDL
    if not states:
        return spark.createDataFrame([], ddl)
    mu = spark.createDataFrame(
        [(n, j, float(v)) for n, m in diag.items() for j, v in enumerate(m["mean"])],
        "dataset string, col_idx int, mu double",
    )
    packed = pack_dense_rows(rows.filter(F.col("dataset").isin([s.dataset for s in states])))
    states, components = fit_wide(spark, packed, mu, states)
    out = []
    for s in states:
        tr = np.asarray(s.trace, dtype=np.float64).reshape(-1, 3)
        out.append((s.dataset, s.dim, s.n_rows, s.n_features, 0, s.iterations, s.status,
                    float(s.noise_var), s.frob_sq, [float(v) for v in diag[s.dataset]["mean"]],
                    tr[:, 0].tolist(), tr[:, 1].tolist(), tr[:, 2].tolist()))
    fits = spark.createDataFrame(out, ddl.replace("loadings array<double>, ", ""))
    # Columns without any non-zero cell have no loadings in the table of components.
    every = fits.select("dataset", "dim", F.explode(F.sequence(F.lit(0), F.col("n_features") - 1)).alias("col_idx"))
    filled = every.join(components, ["dataset", "col_idx"], "left").withColumn(
        "comp", F.coalesce("comp", F.array_repeat(F.lit(0.0), F.col("dim"))))
    loadings = filled.groupBy("dataset").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("col_idx", "comp")))["comp"]).alias("loadings"))
    names = [field.split()[0] for field in ddl.split(", ")]
    return materialize(fits.join(loadings, "dataset").select(*names))


def fitted_profiles(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    """The fitted models, computed once and checkpointed (one small row per dataset)."""
    fits = materialize(fit_profiles(spark, folder, rows))
    log_refusals(spark, folder, fits, LAYOUT_ROWS)
    return fits


FIT_SUMMARY = ["dataset", "n_rows", "n_features", "dim", "iterations", "status", "noise_var", "frob_sq"]


def fit_profiles_models(spark: SparkSession, folder: str) -> DataFrame:
    return fitted_profiles(spark, folder).select(*FIT_SUMMARY)


def profile_components(spark: SparkSession, folder: str) -> DataFrame:
    return components_long(fitted_profiles(spark, folder))


def fit_trace_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return trace_long(fitted_profiles(spark, folder))


def reduce_profiles(spark: SparkSession, folder: str, fits: DataFrame | None = None) -> DataFrame:
    """``reduced = y·C`` for every valid current row of a fitted dataset.

    The valid rows are deduplicated and written once; the fit and the projection both read
    the written rows.
    """
    valid = written_valid_profiles(spark, folder)
    fits = fits if fits is not None else fitted_profiles(spark, folder, valid)
    models = broadcast_if_small(fits.select("dataset", "loadings", "dim"))
    rows = valid.select("dataset", "profile_id", "features")
    return project(rows, models).select("dataset", "profile_id", "reduced")


def dim_sweep(spark: SparkSession, folder: str, max_dim: int = 8) -> DataFrame:
    """Independent fits for d = 1 .. min(max_dim, D − 1) of every dense dataset.

    Datasets beyond ``SCATTER_MAX_WIDTH`` run the iterative EM, each (dataset, d) under its own
    key in one shared loop, so no D×D matrix is built for them either.
    """
    cat = catalogue(spark, folder, LAYOUT_ROWS).withColumn(
        "_dims", F.sequence(F.lit(1), F.least(F.lit(max_dim), F.col("n_features") - 1))
    ).filter(F.col("n_features") >= 2).withColumn("sweep_dim", F.explode("_dims"))
    wide = [r["dataset"] for r in cat.select("dataset", "n_features").distinct().collect()
            if r["n_features"] > SCATTER_MAX_WIDTH]
    rows = valid_profiles(spark, folder)
    narrow_rows = rows.filter(~F.col("dataset").isin(wide)) if wide else rows
    runs = fit_runs(moments(narrow_rows.select("dataset", "features")), cat, dim_col="sweep_dim")
    out = fit_on_moments(runs).select("dataset", "dim", "iterations", "status", "noise_var")
    if wide:
        keyed = F.concat_ws("#", F.col("dataset"), F.col("sweep_dim").cast("string"))
        wide_cat = cat.filter(F.col("dataset").isin(wide))
        dims = F.broadcast(wide_cat.select("dataset", "sweep_dim"))
        wide_rows = rows.filter(F.col("dataset").isin(wide)).join(dims, "dataset").select(
            keyed.alias("dataset"), "profile_id", "features"
        )
        params = wide_cat.select(keyed.alias("dataset"), F.col("sweep_dim").alias("target_dim"),
                                 "max_iters", "tolerance")
        fits = fit_wide_dense(spark, wide_rows, params)
        out = out.unionByName(fits.select(
            F.split("dataset", "#")[0].alias("dataset"), "dim", "iterations", "status", "noise_var"
        ))
    return out


# ---------------------------------------------------------------- saved states

def _restart_runs(spark: SparkSession, folder: str, mom: DataFrame) -> DataFrame:
    st = latest_states(spark, folder).filter(F.col("layout") == LAYOUT_ROWS).select(
        "dataset", "state_id", F.col("iteration").alias("start_iteration"),
        F.col("loadings").alias("start_loadings"), F.col("noise_var").alias("start_noise_var"),
    )
    cat = _fit_ready_catalogue(spark, folder)
    return fit_runs(mom, cat).join(F.broadcast(st), "dataset", "left")


def resume_fit_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Continue each fit-ready dataset from its newest usable state, to the stop rule."""
    runs = _restart_runs(spark, folder, profile_moments(spark, folder))
    runs = runs.withColumn(
        "max_steps",
        F.greatest(F.lit(0), F.col("max_steps") - F.coalesce("start_iteration", F.lit(0))),
    )
    # The state ids come from the small states table, not from the runs, so the moments
    # pass is not evaluated a second time for them.
    ids = latest_states(spark, folder).filter(F.col("layout") == LAYOUT_ROWS).select(
        "dataset", F.col("state_id").alias("start_state_id")
    )
    fits = fit_on_moments(runs.drop("state_id"))
    return fits.join(F.broadcast(ids), "dataset", "left").select(
        "dataset", "start_state_id", "start_iteration", "iterations", "status", "noise_var"
    )


def em_step_fits(spark: SparkSession, folder: str, mom: DataFrame | None = None) -> DataFrame:
    """Exactly one EM step from each fit-ready dataset's restart state."""
    mom = mom if mom is not None else profile_moments(spark, folder)
    runs = _restart_runs(spark, folder, mom).filter(F.col("state_id").isNotNull())
    runs = runs.withColumn("max_steps", F.lit(1)).withColumn("tolerance", F.lit(float("-inf")))
    return fit_on_moments(runs.drop("state_id")).filter(F.col("status") != "singular")


def em_step_from_state(spark: SparkSession, folder: str) -> DataFrame:
    fits = materialize(em_step_fits(spark, folder))
    return components_long(fits.select("dataset", "dim", "loadings", "noise_var")).join(
        fits.select("dataset", "noise_var"), "dataset"
    )


def _scored_rows(spark: SparkSession, folder: str, rows: DataFrame | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    rows = rows if rows is not None else written_valid_profiles(spark, folder)
    st = latest_states(spark, folder).filter(F.col("layout") == LAYOUT_ROWS).select(
        "dataset", "loadings", "dim", "noise_var"
    )
    scored = scores_op(
        rows.select("dataset", "profile_id", "sample_code", "class_name", "features"),
        st, means_table(rows),
    )
    return scored, st


def latent_scores(spark: SparkSession, folder: str) -> DataFrame:
    scored, _ = _scored_rows(spark, folder)
    return scored.select("dataset", "profile_id", "scores")


def project_rows(spark: SparkSession, folder: str) -> DataFrame:
    st = latest_states(spark, folder).filter(F.col("layout") == LAYOUT_ROWS)
    rows = valid_profiles(spark, folder).select("dataset", "profile_id", "features")
    return project(rows, st.select("dataset", "loadings", "dim")).select(
        "dataset", "profile_id", "reduced"
    )


def latent_cross_product(spark: SparkSession, folder: str) -> DataFrame:
    """``A = Σ (y − μ)ᵀ x`` per dataset, D×d."""
    scored, _ = _scored_rows(spark, folder)
    centred = scored.withColumn("_yc", subtract("features", "means"))
    return outer_products(centred, "_yc", "scores", "dataset").withColumnsRenamed({"i": "feature", "j": "component"})


def latent_gram(spark: SparkSession, folder: str) -> DataFrame:
    """``XᵀX = Σ xᵀx`` per dataset, d×d, without the noise term."""
    scored, _ = _scored_rows(spark, folder)
    return outer_products(scored, "scores", "scores", "dataset").withColumnsRenamed({"i": "a", "j": "b"})


def reconstruction_term(spark: SparkSession, folder: str) -> DataFrame:
    """``ss3 = Σ x·(C′ᵀy)`` with scores of the saved state and C′ one EM step later.

    The scores sum to zero, so the row is centred first: the same number, without the
    rounding of ``Σx`` being multiplied by ``C′ᵀμ`` on data far from the origin.
    """
    rows = written_valid_profiles(spark, folder)
    scored, _ = _scored_rows(spark, folder, rows)
    new = em_step_fits(spark, folder, moments(rows.select("dataset", "features"))).select(
        "dataset", row_major_to_columns(F.col("loadings"), F.col("dim")).alias("_new_cols")
    )
    return (
        scored.join(F.broadcast(new), "dataset")
        .withColumn("_t", dot("scores", times_columns(subtract("features", "means"), "_new_cols")))
        .groupBy("dataset")
        .agg(F.sum("_t").alias("ss3"))
    )


def _row_errors(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    scored, st = _scored_rows(spark, folder, rows)
    return error_op(scored, st).select("dataset", "profile_id", "error", "sample_code")


def reconstruction_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far each valid row is from its reconstruction."""
    return _row_errors(spark, folder).drop("sample_code")


def top_anomalies(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` worst-reconstructed rows per dataset (ties by profile_id)."""
    from pyspark.sql import Window

    w = Window.partitionBy("dataset").orderBy(F.col("error").desc(), F.col("profile_id").asc())
    return (
        _row_errors(spark, folder)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("dataset", F.col("rank").cast("int"), "profile_id", "error", "sample_code")
    )


def reconstruction_r2(spark: SparkSession, folder: str) -> DataFrame:
    rows = written_valid_profiles(spark, folder)
    err = _row_errors(spark, folder, rows).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("error").alias("residual_sq")
    )
    frob = stats.centered_frobenius(rows).select("dataset", "frob_sq")
    return err.join(frob, "dataset").withColumn(
        "r2",
        F.when(F.col("frob_sq") == 0, F.lit(None).cast("double")).otherwise(
            1 - F.col("residual_sq") / F.col("frob_sq")
        ),
    ).select("dataset", "n_rows", "residual_sq", "frob_sq", "r2")



# ---------------------------------------------------------------- spectra and sketches

def principal_eigenvalues(spark: SparkSession, folder: str) -> DataFrame:
    from lowrank.operators.eigen import leading_eigenvalues

    mom = profile_moments(spark, folder).filter(F.col("n") >= 2)
    return leading_eigenvalues(mom)


def principal_subspace(spark: SparkSession, folder: str) -> DataFrame:
    from lowrank.operators.eigen import principal_basis

    runs = fit_runs(profile_moments(spark, folder), _fit_ready_catalogue(spark, folder))
    return principal_basis(runs)


def approx_distinct_samples(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per dataset: current rows and a HyperLogLog++ estimate of distinct sample codes."""
    from lowrank.sources.profiles import upsert_profiles

    return upsert_profiles(spark, folder).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.approx_count_distinct("sample_code", rsd).alias("approx_samples"),
    )


# Reference SQL (DuckDB) for the per-feature statistics of the valid rows.
VALID_CELLS_SQL = CURRENT_ROWS_SQL + """
, cells AS (
  SELECT dataset, profile_id, (generate_subscripts(features, 1) - 1)::INTEGER AS feature,
         unnest(features) AS value
  FROM cls WHERE row_class = 'valid'
)
"""

COLUMN_MEANS_SQL = VALID_CELLS_SQL + """
SELECT dataset, feature, count(*)::BIGINT AS n_rows, avg(value) AS mean
FROM cells GROUP BY dataset, feature
"""

FEATURE_SUMMARY_SQL = VALID_CELLS_SQL + """
SELECT dataset, feature, count(*)::BIGINT AS n_rows, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY dataset, feature
"""

CENTERED_FROBENIUS_SQL = VALID_CELLS_SQL + """
SELECT dataset, max(n)::BIGINT AS n_rows, sum(n * v) AS frob_sq, sqrt(sum(n * v)) AS frob_norm
FROM (SELECT dataset, feature, count(*) AS n, var_pop(value) AS v FROM cells GROUP BY ALL)
GROUP BY dataset
"""

UNPIVOT_FEATURES_SQL = VALID_CELLS_SQL + """
SELECT dataset, profile_id, feature, value FROM cells
"""

LATEST_MODEL_STATE_SQL = """
SELECT s.dataset, s.state_id, s.iteration, s.dim, s.noise_var, s.saved_at
FROM model_states s JOIN datasets d USING (dataset)
WHERE s.dim = d.target_dim AND len(s.loadings) = d.n_features * s.dim
QUALIFY row_number() OVER (PARTITION BY s.dataset ORDER BY s.iteration DESC, s.saved_at DESC) = 1
"""

PROJECT_ROWS_SQL = VALID_CELLS_SQL + """
, st AS (""" + LATEST_MODEL_STATE_SQL.replace("s.saved_at\n", "s.saved_at, s.loadings\n") + """
), prod AS (
  SELECT c.dataset, c.profile_id, k, sum(c.value * st.loadings[c.feature * st.dim + k + 1]) AS z
  FROM cells c JOIN st USING (dataset), range(0, st.dim) r(k)
  WHERE EXISTS (SELECT 1 FROM datasets d WHERE d.dataset = c.dataset AND d.layout = 'rows')
  GROUP BY ALL
)
SELECT dataset, profile_id, list(z ORDER BY k) AS reduced FROM prod GROUP BY dataset, profile_id
"""

CENTER_ROWS_SQL = VALID_CELLS_SQL + """
, m AS (SELECT dataset, feature, avg(value) AS mean FROM cells GROUP BY ALL)
SELECT c.dataset, c.profile_id, list(c.value - m.mean ORDER BY c.feature) AS centered
FROM cells c JOIN m USING (dataset, feature)
GROUP BY c.dataset, c.profile_id
"""

DATASET_MOMENTS_SQL = VALID_CELLS_SQL + """
, f AS (SELECT dataset, feature, count(*) AS n, avg(value) AS mean, var_pop(value) AS v
        FROM cells GROUP BY ALL)
SELECT dataset, max(n)::BIGINT AS n_rows, list(mean ORDER BY feature) AS means, sum(n * v) AS frob_sq
FROM f GROUP BY dataset
"""
