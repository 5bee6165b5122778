"""Headerless comma-separated matrix files, stored one physical line per row.

A line becomes a matrix row when it splits on commas into exactly D fields (D from the
catalogue), each a finite decimal number once surrounding white space (spaces, tabs, a
trailing carriage return) is removed.  Blank lines are skipped; any other line is quarantined
as ``wrong_width`` or ``bad_field``.  All of it is column expressions on the line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.session import broadcast_if_small
from lowrank.sources.tables import LAYOUT_TEXT, catalogue, dim_ok, read_table

# A finite decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_FIELD = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
EDGE_SPACE = r"^[ \t\r]+|[ \t\r]+$"


def dataset_of(path_col, layout_folder: str):
    """The dataset code: the folder after ``landing/<layout_folder>/`` in the path."""
    return F.regexp_extract(path_col, rf"landing/{layout_folder}/([^/]+)/", 1)


def parse_lines(lines: DataFrame, widths: DataFrame) -> DataFrame:
    """Classify each line as ``blank``, ``row``, ``wrong_width`` or ``bad_field``.

    ``lines`` holds ``path, line_no, line`` and optionally ``dataset`` (else taken from the
    landing path); ``widths`` holds ``dataset, n_features``.
    """
    fields = F.transform(F.split(F.col("line"), ",", -1), lambda f: F.regexp_replace(f, EDGE_SPACE, ""))
    if "dataset" not in lines.columns:
        lines = lines.withColumn("dataset", dataset_of(F.col("path"), "text"))
    df = lines.join(
        F.broadcast(widths), "dataset"
    ).withColumn("_fields", fields)
    blank = F.regexp_replace(F.col("line"), r"[ \t\r]", "") == ""
    # A number such as 1e999 has the right form but no finite value.
    good = F.forall("_fields", lambda f: f.rlike(DECIMAL_FIELD) & (F.abs(f.try_cast("double")) < float("inf")))
    status = (
        F.when(blank, F.lit("blank"))
        .when(F.size("_fields") != F.col("n_features"), F.lit("wrong_width"))
        .when(~good, F.lit("bad_field"))
        .otherwise(F.lit("row"))
    )
    return df.withColumn("status", status).withColumn(
        "values",
        F.when(F.col("status") == "row", F.transform("_fields", lambda f: f.cast("double"))),
    ).drop("_fields")


def parsed_text(spark: SparkSession, folder: str) -> DataFrame:
    cat = broadcast_if_small(catalogue(spark, folder, LAYOUT_TEXT))
    return parse_lines(read_table(spark, folder, "matrix_text"), cat.select("dataset", "n_features")).join(
        cat.drop("n_features"), "dataset"
    )


def read_matrix_text(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric rows keyed by file and line; repeated lines stay separate rows."""
    return parsed_text(spark, folder).filter(F.col("status") == "row").select(
        "dataset", "path", "line_no", "values"
    )


def text_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines that are not rows, with the reason and the stored line."""
    return parsed_text(spark, folder).filter(F.col("status").isin("wrong_width", "bad_field")).select(
        "dataset", "path", "line_no", F.col("status").alias("reason"), "line"
    )


def text_matrix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per text dataset: line counts by class, distinct rows, and whether the job can run."""
    p = parsed_text(spark, folder)
    counts = p.groupBy("dataset").agg(
        F.countDistinct("path").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s if s != 'row' else 'rows'}")
          for s in ("blank", "row", "wrong_width", "bad_field")],
        F.countDistinct("values").alias("n_distinct_rows"),
    )
    cat = catalogue(spark, folder, LAYOUT_TEXT)
    cols = ["n_files", "n_lines", "n_blank", "n_rows", "n_wrong_width", "n_bad_field", "n_distinct_rows"]
    return cat.join(counts, "dataset", "left").select(
        "dataset", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
        dim_ok().alias("dim_ok"),
    ).withColumn("run_ok", F.col("dim_ok") & (F.col("n_rows") >= 2))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read real text files as ``(path, line_no, line)``, numbering lines within each file.

    Line numbers follow the read order: splits by their start offset, lines by their position
    within the split, so no file is gathered into one task to be numbered.
    """
    from lowrank.operators.ordering import number_lines

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mono"),
        F.col("value").alias("line"),
    )
    return number_lines(raw).select("path", "line_no", "line")


# Reference SQL (DuckDB) for the text-matrix jobs.
PARSED_TEXT_SQL = r"""
WITH t AS (
  SELECT m.path, m.line_no, m.line, d.dataset, d.n_features, d.target_dim,
         list_transform(string_split(m.line, ','), lambda f: regexp_replace(f, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS fields
  FROM matrix_text m
  JOIN datasets d ON d.dataset = regexp_extract(m.path, 'landing/text/([^/]+)/', 1) AND d.layout = 'text'
), p AS (
  SELECT *, CASE WHEN regexp_replace(line, '[ \t\r]', '', 'g') = '' THEN 'blank'
                 WHEN len(fields) <> n_features THEN 'wrong_width'
                 WHEN len(list_filter(fields, lambda f: NOT regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0 THEN 'bad_field'
                 ELSE 'row' END AS status
  FROM t
)
"""

READ_MATRIX_TEXT_SQL = PARSED_TEXT_SQL + """
SELECT dataset, path, line_no, list_transform(fields, lambda f: f::DOUBLE) AS values FROM p WHERE status = 'row'
"""

TEXT_LINE_QUARANTINE_SQL = PARSED_TEXT_SQL + """
SELECT dataset, path, line_no, status AS reason, line FROM p WHERE status IN ('wrong_width', 'bad_field')
"""

TEXT_MATRIX_REPORT_SQL = PARSED_TEXT_SQL + """
SELECT d.dataset,
       count(DISTINCT p.path)::BIGINT AS n_files, count(p.line)::BIGINT AS n_lines,
       count(*) FILTER (WHERE status = 'blank')::BIGINT AS n_blank,
       count(*) FILTER (WHERE status = 'row')::BIGINT AS n_rows,
       count(*) FILTER (WHERE status = 'wrong_width')::BIGINT AS n_wrong_width,
       count(*) FILTER (WHERE status = 'bad_field')::BIGINT AS n_bad_field,
       count(DISTINCT CASE WHEN status = 'row' THEN list_transform(fields, lambda f: f::DOUBLE) END)::BIGINT AS n_distinct_rows,
       (d.target_dim >= 1 AND d.target_dim <= d.n_features) AS dim_ok,
       (d.target_dim >= 1 AND d.target_dim <= d.n_features) AND count(*) FILTER (WHERE status = 'row') >= 2 AS run_ok
FROM datasets d LEFT JOIN p USING (dataset)
WHERE d.layout = 'text'
GROUP BY d.dataset, d.target_dim, d.n_features
"""


def read_matrix(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """Numeric rows of headerless comma-separated files at ``path``: ``(path, line_no, values)``.

    ``width`` defaults to the field count of the first non-blank line.  A line that is not a
    row of that width raises an error, as a malformed field would in the command-line job.
    """
    lines = read_text_files(spark, path).withColumn("dataset", F.lit("input"))
    if width is None:
        first = lines.filter(F.regexp_replace("line", r"[ \t\r]", "") != "").agg(
            F.min(F.struct("path", "line_no", "line")).alias("f")
        ).collect()[0]["f"]
        if first is None:
            raise ValueError(f"{path}: no data lines")
        width = len(first["line"].split(","))
    widths = spark.createDataFrame([("input", width)], "dataset string, n_features int")
    parsed = parse_lines(lines, widths)
    bad = parsed.filter(F.col("status").isin("wrong_width", "bad_field")).select("path", "line_no", "status").take(1)
    if bad:
        b = bad[0]
        raise ValueError(f"{b['path']} line {b['line_no']}: {b['status']}")
    return parsed.filter(F.col("status") == "row").select("path", "line_no", "values")
