"""Sparse matrices stored as ``(dataset, row_key, col_idx, value)`` entries.

An entry is valid when its value is not null and ``0 <= col_idx < D``.  A cell's value is the
sum of all its valid entries; absent cells and cells summing to 0 are zero and not stored.
Every row key seen among a dataset's entries is a row of its matrix, even when all of its
entries are invalid or cancel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.sources.tables import LAYOUT_CELLS, catalogue, read_table


def tagged_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of catalogued sparse datasets with ``reason`` null when valid."""
    cat = F.broadcast(catalogue(spark, folder, LAYOUT_CELLS).select("dataset", "n_features"))
    e = read_table(spark, folder, "sparse_cells").join(cat, "dataset")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when((F.col("col_idx") < 0) | (F.col("col_idx") >= F.col("n_features")), F.lit("bad_column"))
    )
    return e.withColumn("reason", reason)


def clean_cells(entries: DataFrame) -> DataFrame:
    """Sum valid entries per cell; keep non-zero cells.  Keys include row_key, so a hot column
    spreads over many reducers."""
    return (
        entries.filter(F.col("reason").isNull())
        .groupBy("dataset", "row_key", "col_idx")
        .agg(F.sum("value").alias("value"))
        .filter(F.col("value") != 0)
    )


def sparse_cells_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_cells(tagged_entries(spark, folder)).select("dataset", "row_key", "col_idx", "value")


def invalid_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The side table of set-aside entries, with reason ``null_value`` or ``bad_column``."""
    return tagged_entries(spark, folder).filter(F.col("reason").isNotNull()).select(
        "dataset", "row_key", "col_idx", "value", "reason"
    )


def write_clean_cells(spark: SparkSession, folder: str, output: str) -> None:
    """Write the clean cells to ``output`` and the set-aside entries to ``output_invalid``."""
    sparse_cells_clean(spark, folder).write.mode("errorifexists").parquet(output)
    invalid_entries(spark, folder).write.mode("errorifexists").parquet(output + "_invalid")


def matrix_rows(entries: DataFrame) -> DataFrame:
    """``(dataset, row_key)``: every row of each matrix."""
    return entries.select("dataset", "row_key").distinct()


def sparse_matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    e = tagged_entries(spark, folder)
    counts = e.groupBy("dataset").agg(
        F.first("n_features").cast("int").alias("n_cols"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("reason") == "null_value", 1)).alias("n_null_value"),
        F.count(F.when(F.col("reason") == "bad_column", 1)).alias("n_bad_column"),
    )
    rows = matrix_rows(e).groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"))
    nz = clean_cells(e).groupBy("dataset").agg(F.count(F.lit(1)).alias("n_nonzero"))
    return counts.join(rows, "dataset").join(nz, "dataset", "left").select(
        "dataset", "n_rows", "n_cols", "n_entries", "n_null_value", "n_bad_column",
        F.coalesce("n_nonzero", F.lit(0)).cast("bigint").alias("n_nonzero"),
    )


def row_counts(entries: DataFrame) -> DataFrame:
    return matrix_rows(entries).groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"))


def column_sums(cells: DataFrame) -> DataFrame:
    """Per dataset and column: the sum and the number of non-zero cells (map-side combined)."""
    return cells.groupBy("dataset", "col_idx").agg(
        F.sum("value").alias("col_sum"), F.count(F.lit(1)).alias("nnz")
    )


def sparse_column_means(spark: SparkSession, folder: str) -> DataFrame:
    e = tagged_entries(spark, folder)
    sums = column_sums(clean_cells(e)).join(F.broadcast(row_counts(e)), "dataset")
    return sums.select("dataset", "col_idx", (F.col("col_sum") / F.col("n_rows")).alias("mean"))


def centered_frobenius_sparse(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """``Σ over all N×D cells of (y − μⱼ)²`` without densifying, from one aggregation of the non-zero cells.

    With ``m`` and ``var`` the mean and variance of a column's ``nnz`` cells, these give ``nnz·(var + (m − μ)²)`` and
    each of the ``N − nnz`` absent cells gives ``μ²``; columns without cells add nothing.  Every
    term is non-negative.
    """
    columns = cells.groupBy("dataset", "col_idx").agg(
        F.count("*").alias("nnz"), F.avg("value").alias("m"), F.var_pop("value").alias("var"))
    mu = F.col("m") * F.col("nnz") / F.col("n_rows")
    total = F.col("nnz") * (F.col("var") + (F.col("m") - mu) ** 2) + (F.col("n_rows") - F.col("nnz")) * mu ** 2
    sums = columns.join(F.broadcast(rows), "dataset").groupBy("dataset").agg(F.sum(total).alias("frob_sq"))
    return rows.join(sums, "dataset", "left").select("dataset", "n_rows", F.coalesce("frob_sq", F.lit(0.0)).alias("frob_sq"))


def sparse_centered_frobenius(spark: SparkSession, folder: str) -> DataFrame:
    e = tagged_entries(spark, folder)
    return centered_frobenius_sparse(clean_cells(e), row_counts(e))


def cells_to_dense_rows(spark: SparkSession, folder: str, max_width: int = 1024) -> DataFrame:
    """Dense rows of the sparse matrices of at most ``max_width`` columns; absent cells are 0.

    Each row gathers at most ``max_width`` cells.
    """
    e = tagged_entries(spark, folder).filter(F.col("n_features") <= max_width)
    cells = clean_cells(e)
    packed = cells.groupBy("dataset", "row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("col_idx", "value"))).alias("_m")
    )
    width = F.broadcast(catalogue(spark, folder, LAYOUT_CELLS).select("dataset", "n_features"))
    rows = matrix_rows(e).join(packed, ["dataset", "row_key"], "left").join(width, "dataset")
    dense = F.transform(
        F.sequence(F.lit(0), F.col("n_features") - 1),
        lambda j: F.coalesce(F.col("_m")[j], F.lit(0.0)),
    )
    return rows.select("dataset", "row_key", dense.alias("features"))


# Reference SQL (DuckDB) for the sparse jobs.
CLEAN_CELLS_SQL = """
WITH e AS (
  SELECT s.*, d.n_features,
         CASE WHEN s.value IS NULL THEN 'null_value'
              WHEN s.col_idx < 0 OR s.col_idx >= d.n_features THEN 'bad_column' END AS reason
  FROM sparse_cells s JOIN datasets d USING (dataset) WHERE d.layout = 'cells'
), c AS (
  SELECT dataset, row_key, col_idx, sum(value) AS value FROM e WHERE reason IS NULL
  GROUP BY ALL HAVING sum(value) <> 0
), n AS (SELECT dataset, count(DISTINCT row_key) AS n_rows FROM e GROUP BY dataset)
"""

SPARSE_CELLS_CLEAN_SQL = CLEAN_CELLS_SQL + "SELECT dataset, row_key, col_idx, value FROM c"

SPARSE_MATRIX_SHAPE_SQL = CLEAN_CELLS_SQL + """
SELECT e.dataset, any_value(n.n_rows)::BIGINT AS n_rows, any_value(e.n_features)::INTEGER AS n_cols,
       count(*)::BIGINT AS n_entries,
       count(*) FILTER (WHERE reason = 'null_value')::BIGINT AS n_null_value,
       count(*) FILTER (WHERE reason = 'bad_column')::BIGINT AS n_bad_column,
       coalesce(any_value(z.n_nonzero), 0)::BIGINT AS n_nonzero
FROM e JOIN n USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS n_nonzero FROM c GROUP BY dataset) z USING (dataset)
GROUP BY e.dataset
"""

SPARSE_COLUMN_MEANS_SQL = CLEAN_CELLS_SQL + """
SELECT c.dataset, c.col_idx, sum(c.value) / any_value(n.n_rows) AS mean
FROM c JOIN n USING (dataset) GROUP BY c.dataset, c.col_idx
"""

SPARSE_CENTERED_FROBENIUS_SQL = CLEAN_CELLS_SQL + """
, mu AS (SELECT c.dataset, c.col_idx, sum(c.value) / any_value(n.n_rows) AS mu
         FROM c JOIN n USING (dataset) GROUP BY ALL)
SELECT n.dataset, n.n_rows::BIGINT AS n_rows,
       coalesce((SELECT sum((c.value - mu.mu) ^ 2 - mu.mu ^ 2) FROM c JOIN mu USING (dataset, col_idx)
                 WHERE c.dataset = n.dataset), 0)
       + n.n_rows * coalesce((SELECT sum(mu ^ 2) FROM mu WHERE mu.dataset = n.dataset), 0) AS frob_sq
FROM n
"""

CELLS_TO_DENSE_ROWS_SQL = CLEAN_CELLS_SQL + """
, rows AS (SELECT DISTINCT e.dataset, e.row_key, e.n_features FROM e WHERE e.n_features <= 1024)
, grid AS (SELECT r.dataset, r.row_key, f.j FROM rows r, LATERAL range(0, r.n_features) f(j))
SELECT g.dataset, g.row_key, list(coalesce(c.value, 0.0) ORDER BY g.j) AS features
FROM grid g LEFT JOIN c ON c.dataset = g.dataset AND c.row_key = g.row_key AND c.col_idx = g.j
GROUP BY g.dataset, g.row_key
"""
