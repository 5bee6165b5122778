"""Fit-and-reduce jobs for keyed matrices: text exports and the command-line reduction job.

A keyed matrix is any DataFrame with a ``dataset`` column and an ``array<double>`` row
column.  The fit is the scatter path: one moments pass, then each dataset's recurrence in a
grouped task; reduction is a broadcast join of the small model table back to the rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.arrays import row_major_to_columns, times_columns
from lowrank.operators.em import fit_on_moments
from lowrank.operators.moments import moments
from lowrank.operators.ordering import number_rows
from lowrank.operators.row_space import fit_short
from lowrank.session import broadcast_if_small, materialize
from lowrank.sources.sinks import text_lines, write_lines_per_dataset, write_ordered_lines
from lowrank.sources.text import parse_lines, read_matrix_text, read_text_files

log = logging.getLogger(__name__)


def fit_keyed(rows: DataFrame, params: DataFrame, vec: str = "values") -> DataFrame:
    """Fit each dataset of ``rows``; ``params`` holds ``dataset, target_dim, max_iters, tolerance``."""
    mom = moments(rows.select("dataset", F.col(vec).alias("features")))
    runs = mom.filter(F.col("n") >= 2).join(F.broadcast(params), "dataset").select(
        "dataset", F.col("target_dim").alias("dim"), "n", "mean", "scatter",
        F.col("max_iters").alias("max_steps"), "tolerance",
    )
    return fit_on_moments(runs)


def reduce_keyed(rows: DataFrame, fits: DataFrame, vec: str = "values") -> DataFrame:
    """``reduced = y·C`` for rows of fitted datasets (uncentred)."""
    models = broadcast_if_small(
        fits.select("dataset", row_major_to_columns(F.col("loadings"), F.col("dim")).alias("_cols"))
    )
    return rows.join(models, "dataset").withColumn("reduced", times_columns(vec, "_cols")).drop("_cols")


def components_text(fits: DataFrame) -> DataFrame:
    """Lines of the components file: one per feature, the row of C in component order."""
    rows = fits.select(
        "dataset", "dim", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.col("n_features") - 1),
            lambda i: F.slice("loadings", i * F.col("dim") + 1, F.col("dim")),
        )).alias("feature", "loadings")
    ).select("dataset", F.col("feature").cast("int"), "loadings")
    return text_lines(rows, "loadings")


# ---------------------------------------------------------------- text datasets

def _text_params(spark: SparkSession, folder: str) -> DataFrame:
    """Fit parameters of text datasets with a valid target_dim (the row count is checked by
    the fit itself, which needs at least 2 rows)."""
    from lowrank.sources.tables import LAYOUT_TEXT, catalogue, dim_ok

    return catalogue(spark, folder, LAYOUT_TEXT).filter(dim_ok()).select(
        "dataset", "target_dim", "max_iters", "tolerance"
    )


def text_fits(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    """Fits of the text datasets that pass the report's run check, computed once."""
    from lowrank.plans.dense import log_refusals
    from lowrank.sources.tables import LAYOUT_TEXT

    rows = rows if rows is not None else read_matrix_text(spark, folder)
    fits = materialize(fit_keyed(rows, _text_params(spark, folder)))
    log_refusals(spark, folder, fits, LAYOUT_TEXT)
    return fits


def text_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed text rows, written once for jobs that fit and then project them."""
    return materialize(read_matrix_text(spark, folder))


def reduce_text_matrix(spark: SparkSession, folder: str) -> DataFrame:
    rows = text_rows(spark, folder)
    return reduce_keyed(rows, text_fits(spark, folder, rows)).select(
        "dataset", "path", "line_no", "reduced"
    )


def text_latent_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Centred E-step scores ``(y − μ)·P`` of every text row under its dataset's fitted model,
    next to the published uncentred reduction ``y·C``."""
    from lowrank.operators.transforms import latent_scores

    rows = text_rows(spark, folder)
    fits = text_fits(spark, folder, rows)
    scored = latent_scores(rows, fits.select("dataset", "loadings", "dim", "noise_var"),
                           fits.select("dataset", "means"), vec="values")
    return scored.select("dataset", "path", "line_no", "scores")


def write_components_text(spark: SparkSession, folder: str) -> DataFrame:
    return components_text(text_fits(spark, folder)).select("dataset", "feature", "loadings", "line")


def reduced_text_rows(reduced: DataFrame) -> DataFrame:
    """Number each dataset's rows by (path, line_no) and format their lines."""
    numbered = number_rows(reduced, ["dataset"], ["path", "line_no"])
    return text_lines(numbered, "reduced").select("dataset", "row_no", "reduced", "line")


def write_reduced_text(spark: SparkSession, folder: str) -> DataFrame:
    return reduced_text_rows(reduce_text_matrix(spark, folder))


def export_text_reductions(spark: SparkSession, folder: str, output: str, single_file: bool = False) -> None:
    """Write ``<output>_C`` and ``<output>_reduced`` (a folder of ordered text files per dataset, or one
    file each) and the rejected lines to ``<output>_quarantine``."""
    from lowrank.sources.text import text_line_quarantine

    rows = text_rows(spark, folder)
    fits = text_fits(spark, folder, rows)
    comps = components_text(fits)
    write_lines_per_dataset(comps, output + "_C", "feature", single_file=single_file)
    red = reduced_text_rows(reduce_keyed(rows, fits))
    write_lines_per_dataset(red, output + "_reduced", "row_no", single_file=single_file)
    text_line_quarantine(spark, folder).write.mode("errorifexists").parquet(output + "_quarantine")


# ---------------------------------------------------------------- command-line job

def reduce_text_job(spark: SparkSession, input_path: str, output: str, dim: int = 3,
                    max_iters: int = 100, tol: float = 1e-4, single_file: bool = False) -> dict:
    """Read a headerless comma-separated matrix, fit ``dim`` components, write the results.

    Writes ``<output>_C`` (D lines of ``dim`` loadings), ``<output>_reduced`` (one line per
    row, in input order) and ``<output>_quarantine`` (lines that are not rows).  Existing
    output paths are refused.  The width is that of the first non-blank line.  A matrix with
    fewer rows than columns is fitted from products of its rows, any other from products of its
    columns, so the larger side can grow freely.
    """
    lines = read_text_files(spark, input_path).withColumn("dataset", F.lit("input"))
    fields = F.length("line") - F.length(F.translate("line", ",", "")) + 1
    first = (
        lines.filter(F.regexp_replace("line", r"[ \t\r]", "") != "")
        .agg(F.min(F.struct("path", "line_no", fields.alias("fields"))).alias("f"))
        .collect()[0]["f"]
    )
    if first is None:
        raise ValueError(f"{input_path}: no data lines")
    width = first["fields"]
    if not 1 <= dim <= width:
        raise ValueError(f"dim must be within 1..{width}, got {dim}")
    widths = spark.createDataFrame([("input", width)], "dataset string, n_features int")
    parsed = parse_lines(lines, widths)
    rows = materialize(parsed.filter(F.col("status") == "row").select("dataset", "path", "line_no", "values"))
    bad = parsed.filter(F.col("status").isin("wrong_width", "bad_field"))
    n_rows = rows.count()
    if n_rows < 2:
        raise ValueError(f"{input_path}: fewer than 2 readable rows")
    fit = _fit_short_text if n_rows < width else _fit_long_text
    fits, components, reduced = fit(rows, n_rows, width, dim, max_iters, float(tol))
    for number, noise_var in enumerate(fits.first()["trace_ss"], 1):
        log.info("noise variance after step %d: %r", number, noise_var)
    write_ordered_lines(components, output + "_C", ["feature"], single_file=single_file)
    write_ordered_lines(text_lines(reduced, "reduced"), output + "_reduced", ["path", "line_no"], single_file=single_file)
    bad.select("path", "line_no", F.col("status").alias("reason"), "line").write.mode(
        "errorifexists"
    ).parquet(output + "_quarantine")
    return fits.select("n_rows", "n_features", "iterations", "status", "noise_var").first().asDict()


def _fit_long_text(rows: DataFrame, n_rows: int, width: int, dim: int, max_iters: int, tol: float
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit, lines of components and reduced rows of a matrix with at least as many rows as columns."""
    params = rows.sparkSession.createDataFrame(
        [("input", dim, max_iters, tol)], "dataset string, target_dim int, max_iters int, tolerance double")
    fits = materialize(fit_keyed(rows, params))
    return fits, components_text(fits), reduce_keyed(rows, fits)


def _fit_short_text(rows: DataFrame, n_rows: int, width: int, dim: int, max_iters: int, tol: float
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The same for a matrix with fewer rows than columns."""
    params = rows.sparkSession.createDataFrame(
        [("input", n_rows, width, dim, max_iters, tol)],
        "dataset string, n_rows int, n_features int, dim int, max_steps int, tolerance double")
    numbered = number_rows(rows, ["dataset"], ["path", "line_no"])
    found = fit_short(numbered, params)
    reduced = numbered.select("dataset", "row_no", "path", "line_no").join(found.reduced, ["dataset", "row_no"])
    return found.fits, text_lines(found.components, "loadings"), reduced


# ---------------------------------------------------------------- attribute-relation datasets

def arff_fits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Fit every ARFF dataset on all its converted rows (numeric attributes plus the code)."""
    from lowrank.sources.arff import converted_arff
    from lowrank.sources.tables import LAYOUT_ARFF, catalogue

    cat = catalogue(spark, folder, LAYOUT_ARFF)
    from lowrank.plans.dense import log_refusals

    # Every value is a feature, the class code included: D = numeric attributes + 1.  The fit refuses rows of another width.
    rows = materialize(converted_arff(spark, folder).join(F.broadcast(cat.select("dataset")), "dataset"))
    params = cat.filter(
        (F.col("target_dim") >= 1) & (F.col("target_dim") <= F.col("n_features") + 1)
    ).select("dataset", "target_dim", "max_iters", "tolerance")
    fits = materialize(fit_keyed(rows, params))
    log_refusals(spark, folder, fits, LAYOUT_ARFF)
    return rows, fits


def reduce_arff_dataset(spark: SparkSession, folder: str) -> DataFrame:
    rows, fits = arff_fits(spark, folder)
    return reduce_keyed(rows, fits).select("dataset", "path", "line_no", "reduced")


def export_arff_reductions(spark: SparkSession, folder: str, output: str) -> None:
    """Write components and reduced rows of every ARFF dataset as comma text, per dataset."""
    rows, fits = arff_fits(spark, folder)
    write_lines_per_dataset(components_text(fits), output + "_C", "feature")
    red = reduced_text_rows(reduce_keyed(rows, fits))
    write_lines_per_dataset(red, output + "_reduced", "row_no")


def write_numeric_text(spark: SparkSession, folder: str, output: str) -> None:
    """One headerless comma-separated output per converted ARFF file, rows in line order."""
    from lowrank.sources.arff import converted_arff

    conv = converted_arff(spark, folder).withColumn("file", F.regexp_replace("path", r"[/\\]", "__"))
    write_lines_per_dataset(conv, output, "line_no", key="file")
