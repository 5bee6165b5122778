"""Shards of near-equal bytes by sampled splitters.

Rows are ordered by a key of the text's hash, then the row id's hash, so equal texts lie side by side and
a very large group of them can still be cut. A sample in which a row's chance follows its size gives
quantiles of that key; they deal the rows into many ranges of about the same bytes, whatever the group
sizes. Exact totals of the ranges then say where each shard begins, and a range in which a shard fills up
is subdivided at that row by its own running total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowrank.session import materialize
from lowrank.sources.tables import read_table

SHARDS = 24
#: Ranges for each shard; one range is one window group.
RANGES_PER_SHARD = 16
#: Sampled keys for each range, on average.
SAMPLES_PER_RANGE = 200


def _range_of(splitters: list[int]) -> Column:
    """How many splitters are at or below the key; found among those that share its first byte."""
    first_byte = F.shiftright("_key", 56) + 128
    groups: list[list[int]] = [[] for _ in range(256)]
    for splitter in splitters:
        groups[(splitter >> 56) + 128].append(splitter)
    before, parts, count = [], [], 0
    for group in groups:
        before.append(F.lit(count))
        parts.append(F.array(*[F.lit(x).cast("long") for x in [*group, (1 << 63) - 1]]))
        count += len(group)
    near = F.element_at(F.array(*parts), (first_byte + 1).cast("int"))
    below = F.size(F.filter(near, lambda x: (x <= F.col("_key")) & (x < (1 << 63) - 1)))
    return F.element_at(F.array(*before), (first_byte + 1).cast("int")) + below


def into_shards(docs: DataFrame, shards: int = SHARDS, keep: list[str] | None = None) -> DataFrame:
    """Deal all `docs` (doc_id, text) into `shards` shards of near-equal size.

    Adds size (UTF-8 bytes of the text plus 8; a null has none), text_crc32, shard and slot (0, 1, ... in a
    shard) to the columns `keep`, by default doc_id alone; columns that have these names already, as in a corpus dealt before, are
    replaced. Shards differ by about one document at most. With fewer documents than shards, some shards stay empty. Equal texts lie
    side by side, and a group of them is cut where a shard is full.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 40))
    own = {"_key": key, "_size": F.octet_length(text).cast("long") + 8, "_crc": F.crc32(text)}
    keep = ["doc_id"] if keep is None else [c for c in keep if c not in ("size", "text_crc32", "shard", "slot")]
    slim = materialize(docs.select(*[c.alias(n) for n, c in own.items()]))
    total = slim.agg(F.sum("_size")).first()[0] or 1

    ranges = shards * RANGES_PER_SHARD
    chance = F.col("_size") * (ranges * SAMPLES_PER_RANGE / total)
    luck = F.shiftrightunsigned(F.xxhash64("_key", F.lit("sample")), 11) / float(1 << 53)
    quantiles = [i / ranges for i in range(1, ranges)]
    found = slim.filter(luck < chance).agg(F.percentile_approx("_key", quantiles, 10 * ranges)).first()[0]
    range_of = _range_of(sorted(set(found or [])))

    totals = slim.groupBy(range_of.alias("_range")).agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"))

    inside = Window.partitionBy("_range").orderBy("_key", "_size", "_crc")
    running = F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = docs.select(*keep, *[c.alias(n) for n, c in own.items()]).withColumn("_range", range_of)
    rows = rows.withColumns({"_running": running, "_number": F.row_number().over(inside) - 1})
    middle = F.col("_bytes_before") + F.col("_running") - F.col("_size") / 2
    placed = materialize(rows.join(F.broadcast(starts), "_range").select(
        *keep, F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"),
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_number")).alias("_place")))
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *keep, "size", "text_crc32", "shard", (F.col("_place") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the whole documents table; they follow the `bytes` law: near-equal sizes."""
    placed = into_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
