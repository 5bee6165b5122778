"""One scheduled run over the whole catalogue, whatever each dataset's layout.

Dense profiles, text exports and attribute-relation files are fitted on the scatter path;
sparse matrices on the sparse path for wide ones.  Datasets that cannot be fitted are
reported with the reason instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.plans import dense, matrices, sparse
from lowrank.sources.tables import catalogue

OUTCOME = ["dataset", "layout", "n_rows", "n_features", "dim", "iterations", "status", "noise_var", "frob_sq"]


def _summary(fits: DataFrame) -> DataFrame:
    return fits.select("dataset", "n_rows", "n_features", "dim", "iterations", "status", "noise_var", "frob_sq")


def fit_all_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogue dataset: its fit outcome, or ``refused`` with null figures."""
    fitted = [
        _summary(dense.fitted_profiles(spark, folder)),
        _summary(matrices.text_fits(spark, folder)),
        _summary(matrices.arff_fits(spark, folder)[1]),
        sparse.fit_sparse_models(spark, folder),
    ]
    out = fitted[0]
    for f in fitted[1:]:
        out = out.unionByName(f)
    cat = catalogue(spark, folder).select("dataset", "layout")
    return cat.join(out, "dataset", "left").withColumn(
        "status", F.coalesce("status", F.lit("refused"))
    ).select(*OUTCOME)
