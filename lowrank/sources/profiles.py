"""Dense profile rows: the current version of each profile, and row validity.

Deliveries arrive repeatedly; the current table keeps, per ``profile_id``, the version with
the greatest ``received_at``.  Every fit on profiles uses the *valid* current rows: non-null
arrays of the declared width whose cells are all finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowrank.functions.arrays import finite_cells
from lowrank.session import broadcast_if_small
from lowrank.sources.tables import LAYOUT_ROWS, catalogue, dim_ok, read_table

PROFILE_COLUMNS = [
    "profile_id", "dataset", "sample_code", "class_name", "features", "measured_at",
    "received_at", "batch_no", "source_file", "comment",
]

ROW_CLASSES = ("null_array", "wrong_width", "bad_cell", "valid")


def latest_versions(df: DataFrame, key: str = "profile_id", order: str = "received_at") -> DataFrame:
    """Keep, per ``key``, one row with the greatest ``order``.

    Rows equal in (key, order) are identical, so the choice among ties does not matter.  The
    ``row_number() = 1`` filter lets Spark apply a partial per-key limit before the shuffle,
    so repeated deliveries of a key are collapsed map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version", F.row_number().over(w)).filter("_version = 1").drop("_version")


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One row per profile: its latest received version, all columns unchanged."""
    return latest_versions(profiles.select(*PROFILE_COLUMNS))


def row_class(features="features", width="n_features"):
    """Validity class of a profile row against its dataset's declared width."""
    f, w = F.col(features), F.col(width)
    return (
        F.when(f.isNull(), F.lit("null_array"))
        .when(F.size(f) != w, F.lit("wrong_width"))
        .when(~finite_cells(f), F.lit("bad_cell"))
        .otherwise(F.lit("valid"))
    )


def classified_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of catalogued dense datasets with their row class and parameters."""
    cat = broadcast_if_small(catalogue(spark, folder, LAYOUT_ROWS).drop("layout"))
    cur = current_profiles(read_table(spark, folder, "profiles"))
    return (
        cur.join(cat, "dataset")
        .withColumn("row_class", row_class())
        .withColumn("dim_ok", dim_ok())
    )


def valid_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Valid current rows: the rows of the matrix Y of each dense dataset."""
    return classified_profiles(spark, folder).filter(F.col("row_class") == "valid").drop("row_class")


def written_valid_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The valid current rows, deduplicated once and written under the checkpoint folder.

    For jobs that pass over the rows twice (means then scores, fit then projection): both
    passes read the written table instead of repeating the scan and the shuffle by profile.
    """
    from lowrank.session import materialize

    return materialize(valid_profiles(spark, folder).select(
        "dataset", "profile_id", "sample_code", "class_name", "features", "class_list",
        "n_features", "target_dim",
    ))


def upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The current-profiles table, one row per ``profile_id``."""
    return current_profiles(read_table(spark, folder, "profiles"))


def validate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per dense dataset: row counts by validity class, and whether it can be fitted."""
    counts = classified_profiles(spark, folder).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_current"),
        *[F.count(F.when(F.col("row_class") == c, 1)).alias(f"n_{c}") for c in ROW_CLASSES],
    )
    cat = catalogue(spark, folder, LAYOUT_ROWS)
    out = cat.join(counts, "dataset", "left").select(
        "dataset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["n_current"] + [f"n_{c}" for c in ROW_CLASSES]],
        dim_ok().alias("dim_ok"),
    )
    return out.withColumn("fit_ok", F.col("dim_ok") & (F.col("n_valid") >= 2))


def profile_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows that cannot enter a fit, with the first reason that applies."""
    df = classified_profiles(spark, folder)
    reason = F.when(~F.col("dim_ok"), F.lit("bad_dim")).otherwise(F.col("row_class"))
    return (
        df.withColumn("reason", reason)
        .filter(F.col("reason") != "valid")
        .select("profile_id", "dataset", "received_at", "reason")
    )


def matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Per dense dataset: rows with an array and the range of their widths."""
    df = classified_profiles(spark, folder).filter(F.col("features").isNotNull())
    return (
        df.groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(F.size("features")).cast("int").alias("min_width"),
            F.max(F.size("features")).cast("int").alias("max_width"),
            F.first("n_features").cast("int").alias("declared_width"),
        )
        .withColumn(
            "ragged",
            (F.col("min_width") != F.col("declared_width"))
            | (F.col("max_width") != F.col("declared_width")),
        )
    )


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.
CURRENT_ROWS_SQL = """
WITH cur AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY received_at DESC) = 1
), cls AS (
  SELECT cur.*, d.n_features, d.target_dim, d.class_list,
         (d.target_dim >= 1 AND d.target_dim <= d.n_features) AS dim_ok,
         CASE WHEN features IS NULL THEN 'null_array'
              WHEN len(features) <> d.n_features THEN 'wrong_width'
              WHEN len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) > 0 THEN 'bad_cell'
              ELSE 'valid' END AS row_class
  FROM cur JOIN datasets d USING (dataset)
  WHERE d.layout = 'rows'
)
"""

UPSERT_PROFILES_SQL = """
SELECT profile_id, dataset, sample_code, class_name, features, measured_at, received_at,
       batch_no, source_file, comment
FROM profiles
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY received_at DESC) = 1
"""

VALIDATE_PROFILES_SQL = CURRENT_ROWS_SQL + """
SELECT d.dataset,
       count(c.profile_id)::BIGINT AS n_current,
       count(*) FILTER (WHERE c.row_class = 'null_array')::BIGINT AS n_null_array,
       count(*) FILTER (WHERE c.row_class = 'wrong_width')::BIGINT AS n_wrong_width,
       count(*) FILTER (WHERE c.row_class = 'bad_cell')::BIGINT AS n_bad_cell,
       count(*) FILTER (WHERE c.row_class = 'valid')::BIGINT AS n_valid,
       (d.target_dim >= 1 AND d.target_dim <= d.n_features) AS dim_ok,
       (d.target_dim >= 1 AND d.target_dim <= d.n_features)
         AND count(*) FILTER (WHERE c.row_class = 'valid') >= 2 AS fit_ok
FROM datasets d LEFT JOIN cls c USING (dataset)
WHERE d.layout = 'rows'
GROUP BY d.dataset, d.target_dim, d.n_features
"""

PROFILE_QUARANTINE_SQL = CURRENT_ROWS_SQL + """
SELECT profile_id, dataset, received_at,
       CASE WHEN NOT dim_ok THEN 'bad_dim' ELSE row_class END AS reason
FROM cls
WHERE NOT dim_ok OR row_class <> 'valid'
"""

MATRIX_SHAPE_SQL = CURRENT_ROWS_SQL + """
SELECT dataset, count(*)::BIGINT AS n_rows, min(len(features))::INTEGER AS min_width,
       max(len(features))::INTEGER AS max_width, any_value(n_features)::INTEGER AS declared_width,
       (min(len(features)) <> any_value(n_features) OR max(len(features)) <> any_value(n_features)) AS ragged
FROM cls WHERE features IS NOT NULL
GROUP BY dataset
"""
