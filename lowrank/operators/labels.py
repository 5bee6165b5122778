"""Class labels: exact-match encoding against ordered class lists, counts, first appearances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_codes(class_lists: DataFrame) -> DataFrame:
    """``(list_name, class_name, class_code)`` with one code per listed name (first position)."""
    return class_lists.groupBy("list_name", "class_name").agg(
        F.min("position").cast("int").alias("class_code")
    )


def encode(rows: DataFrame, codes: DataFrame, label: str = "class_name",
           list_col: str = "class_list") -> DataFrame:
    """Add ``class_code``: the label's position in its list, exact text; null when unlisted.

    The dictionary is joined on (list, label); it is a catalogue table, broadcast by Spark's
    size estimate when small and shuffled otherwise.
    """
    c = codes.select(
        F.col("list_name").alias("_list"), F.col("class_name").alias("_label"), "class_code"
    )
    return rows.join(
        c, (rows[list_col] == c["_list"]) & (rows[label] == c["_label"]), "left"
    ).drop("_list", "_label")


def first_seen(rows: DataFrame, key: str, label: str, order_cols: list[str]) -> DataFrame:
    """Distinct non-null labels per key, ranked by their first appearance in ``order_cols``."""
    first = (
        rows.filter(F.col(label).isNotNull())
        .groupBy(key, label)
        .agg(F.min(F.struct(*order_cols)).alias("_first"))
    )
    w = Window.partitionBy(key).orderBy(*[F.col(f"_first.{c}") for c in order_cols])
    return first.withColumn("rank", F.row_number().over(w).cast("int")).select(
        key, label, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order_cols], "rank"
    )


def encode_with_list(df: DataFrame, col: str, classes: list[str], out: str = "class_code") -> DataFrame:
    """Replace ``col`` by its 0-based position in ``classes`` (exact text); null when unlisted.

    The list is a literal map in the plan, so it suits short caller-supplied lists; long
    dictionaries go through ``encode`` with a table.
    """
    pairs = []
    for i, c in enumerate(classes):
        pairs += [F.lit(c), F.lit(i)]
    return df.withColumn(out, F.try_element_at(F.create_map(*pairs), F.col(col)))
