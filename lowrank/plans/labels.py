"""Label jobs over dense profiles: class balance, codes, per-class sums and centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.arrays import sq_norm, subtract
from lowrank.operators.labels import class_codes, encode
from lowrank.operators.transforms import project
from lowrank.session import broadcast_if_small, materialize
from lowrank.sources.profiles import CURRENT_ROWS_SQL, classified_profiles, valid_profiles
from lowrank.sources.tables import read_table


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    return class_codes(read_table(spark, folder, "class_lists"))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles per dataset and stored label; ``listed`` is an exact match."""
    cur = classified_profiles(spark, folder).filter(F.col("class_list").isNotNull())
    counts = cur.groupBy("dataset", "class_list", "class_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return encode(counts, _codes(spark, folder)).select(
        "dataset", "class_name", "n_rows", F.col("class_code").isNotNull().alias("listed")
    )


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    cur = classified_profiles(spark, folder).filter(F.col("class_list").isNotNull())
    return encode(cur.select("dataset", "profile_id", "class_name", "class_list"),
                  _codes(spark, folder)).select("dataset", "profile_id", "class_name", "class_code")


def indexed_row_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset a K×D matrix: row c sums the valid rows coded c; empty classes stay 0."""
    rows = valid_profiles(spark, folder).filter(F.col("class_list").isNotNull())
    coded = encode(rows.select("dataset", "class_list", "class_name", "features", "n_features"),
                   _codes(spark, folder)).filter(F.col("class_code").isNotNull())
    sums = coded.select(
        "dataset", "class_code", F.posexplode("features").alias("feature", "v")
    ).groupBy("dataset", "class_code", "feature").agg(F.sum("v").alias("value"))
    # Every (class_code, feature) of the K×D grid, from the catalogue and the class lists.
    cat = read_table(spark, folder, "datasets").filter(
        (F.col("layout") == "rows") & F.col("class_list").isNotNull()
    ).select("dataset", "class_list", "n_features")
    lists = read_table(spark, folder, "class_lists").groupBy("list_name").agg(
        F.max("position").alias("_k")
    )
    grid = (
        cat.join(lists, cat["class_list"] == lists["list_name"])
        .select("dataset", F.explode(F.sequence(F.lit(0), F.col("_k"))).alias("class_code"),
                "n_features")
        .select("dataset", "class_code",
                F.explode(F.sequence(F.lit(0), F.col("n_features") - 1)).alias("feature"))
    )
    used = rows.select("dataset").distinct()
    return (
        grid.join(used, "dataset")
        .join(sums, ["dataset", "class_code", "feature"], "left")
        .select("dataset", F.col("class_code").cast("int"), F.col("feature").cast("int"),
                F.coalesce("value", F.lit(0.0)).alias("value"))
    )


def class_centroids_reduced(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reduced coordinate per dataset, class and component, under the saved models.

    One pass: the valid rows carry their label, so projection and encoding share it.
    """
    from lowrank.plans.states import latest_states
    from lowrank.sources.tables import LAYOUT_ROWS

    st = latest_states(spark, folder).filter(F.col("layout") == LAYOUT_ROWS).select("dataset", "loadings", "dim")
    rows = valid_profiles(spark, folder).filter(F.col("class_list").isNotNull()).select(
        "dataset", "profile_id", "class_list", "class_name", "features"
    )
    coded = encode(rows, _codes(spark, folder)).filter(F.col("class_code").isNotNull())
    red = project(coded, st)
    return (
        red.select("dataset", "class_code", F.posexplode("reduced").alias("component", "v"))
        .groupBy("dataset", "class_code", "component")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("v").alias("mean"))
        .select("dataset", "class_code", F.col("component").cast("int"), "n_rows", "mean")
    )


def class_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """How well the fitted components tell the classes apart: true class against nearest class centroid.

    Rows with an unlisted label or none are left out. Equal distances go to the lowest code.
    """
    from lowrank.plans.dense import fitted_profiles
    from lowrank.sources.profiles import written_valid_profiles

    rows = written_valid_profiles(spark, folder)
    fits = fitted_profiles(spark, folder, rows)
    coded = encode(rows.filter(F.col("class_list").isNotNull()), _codes(spark, folder)).filter(F.col("class_code").isNotNull())
    reduced = materialize(project(coded, fits.select("dataset", "loadings", "dim")).select("dataset", "class_code", "reduced"))
    means = reduced.select("dataset", "class_code", F.posexplode("reduced").alias("component", "value")).groupBy(
        "dataset", "class_code", "component").agg(F.avg("value").alias("mean"))
    in_order = F.array_sort(F.collect_list(F.struct("component", "mean")))
    centres = means.groupBy("dataset", "class_code").agg(in_order["mean"].alias("centre"))
    # One row per dataset with a centre per class: as small as the class lists.
    centres = broadcast_if_small(centres.groupBy("dataset").agg(F.collect_list(F.struct("class_code", "centre")).alias("centres")))
    nearest = F.array_min(F.transform(
        "centres", lambda c: F.struct(sq_norm(subtract("reduced", c["centre"])).alias("distance"), c["class_code"].alias("code"))))
    return reduced.join(centres, "dataset").groupBy(
        "dataset", F.col("class_code").cast("int").alias("class_code"), nearest["code"].cast("int").alias("assigned_code")
    ).agg(F.count("*").alias("n_rows"))


# Reference SQL (DuckDB) for the label jobs: exact-text matches against the dataset's list.
ENCODE_LABELS_SQL = CURRENT_ROWS_SQL + """
SELECT c.dataset, c.profile_id, c.class_name, k.position::INTEGER AS class_code
FROM cls c
LEFT JOIN (SELECT list_name, class_name, min(position) AS position FROM class_lists GROUP BY ALL) k
  ON k.list_name = c.class_list AND k.class_name = c.class_name
WHERE c.class_list IS NOT NULL
"""

CLASS_COUNTS_SQL = CURRENT_ROWS_SQL + """
SELECT c.dataset, c.class_name, count(*)::BIGINT AS n_rows, (k.list_name IS NOT NULL) AS listed
FROM cls c
LEFT JOIN (SELECT DISTINCT list_name, class_name FROM class_lists) k
  ON k.list_name = c.class_list AND k.class_name = c.class_name
WHERE c.class_list IS NOT NULL
GROUP BY c.dataset, c.class_name, listed
"""

INDEXED_ROW_SUM_SQL = CURRENT_ROWS_SQL + """
, codes AS (SELECT list_name, class_name, min(position) AS position FROM class_lists GROUP BY ALL)
, coded AS (
  SELECT c.dataset, k.position AS class_code, c.features
  FROM cls c JOIN codes k ON k.list_name = c.class_list AND k.class_name = c.class_name
  WHERE c.row_class = 'valid'
)
, sums AS (
  SELECT dataset, class_code, feature, sum(v) AS value
  FROM (SELECT dataset, class_code, generate_subscripts(features, 1) - 1 AS feature,
               unnest(features) AS v FROM coded)
  GROUP BY ALL
)
, used AS (SELECT DISTINCT dataset FROM cls WHERE row_class = 'valid' AND class_list IS NOT NULL)
, sizes AS (
  SELECT d.dataset, d.n_features, l.k
  FROM datasets d JOIN (SELECT list_name, max(position) + 1 AS k FROM class_lists GROUP BY ALL) l
    ON l.list_name = d.class_list
  WHERE d.layout = 'rows' AND d.dataset IN (SELECT dataset FROM used)
)
, grid AS (
  SELECT s.dataset, r.code AS class_code, f.feature
  FROM sizes s, LATERAL range(0, s.k) r(code), LATERAL range(0, s.n_features) f(feature)
)
SELECT g.dataset, g.class_code::INTEGER AS class_code, g.feature::INTEGER AS feature,
       coalesce(x.value, 0.0) AS value
FROM grid g LEFT JOIN sums x USING (dataset, class_code, feature)
"""
