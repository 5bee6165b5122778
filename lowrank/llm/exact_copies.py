"""Exact copies of texts by sorting whole contents.

Texts are normalised (each run of white space is one space) and put in order: by their leading bytes, where those tie
by a hash, then by all bytes. Splitters from a sample deal the order out by ranges, every range is sorted with spilling
to disk, and each text is compared in full with its neighbour. Equal texts are in order of their ids, so the first stays.

Ids count for the splitters as well, so a very large group of copies lies in several ranges. Only the first and the last
text of a range can go on in another; these few groups are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.session import materialize
from lowrank.sources.tables import read_table

#: Leading bytes of a text that splitters hold; whole texts would make the sample as large as its longest texts.
LEADING_BYTES = 32
#: Groups that a task gathers before it passes their rows on.
GROUPS_AT_ONCE = 10_000


class _Group(NamedTuple):
    """Equal texts that are next to each other in one range: the text, its hash and the ids in order."""

    text: pa.Buffer
    hash: int
    ids: list[pa.Array]


def normalised(text: str = "text") -> Column:
    """The text with one space for each run of white space; a null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[_Group]:
    group = None
    for batch in batches:
        texts = batch["text"]
        if len(texts) == 0:
            continue
        differs = np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        for begin, end in pairwise([0, *differs.tolist(), len(texts)]):
            text = texts[begin].as_buffer()
            if group is None or begin > 0 or text != group.text:
                if group:
                    yield group
                group = _Group(text, batch["hash"][begin].as_py(), [])
            group.ids.append(batch["doc_id"][begin:end])
    if group:
        yield group


def _rows(groups: list[_Group], edges: set[int]) -> pa.RecordBatch:
    """One row for each id of the groups."""
    sizes = np.array([sum(map(len, g.ids)) for g in groups])
    owner = pa.array(np.repeat(np.arange(len(groups)), sizes))
    first = np.zeros(len(owner), bool)
    first[np.cumsum(sizes) - sizes] = True
    own = [pa.concat_arrays([g.ids[0][:1] for g in groups]), pa.array(sizes), pa.array([g.hash in edges for g in groups]),
           pa.array([hashlib.sha256(g.text).hexdigest() for g in groups])]
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([ids for g in groups for ids in g.ids]), pa.array(first), *(x.take(owner) for x in own)],
        ["doc_id", "is_first", "keep_id", "group_size", "at_edge", "text_sha256"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of a sorted range; those with the hash of its first or last text are marked as `at_edge`."""
    held: list[_Group] = []
    first = None
    for group in _groups(batches):
        first = group.hash if first is None else first
        if len(held) >= GROUPS_AT_ONCE and group.hash != held[-1].hash:
            yield _rows(held, {first})
            held = []
        held.append(group)
    if held:
        yield _rows(held, {first, held[-1].hash})


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which texts of `docs` (doc_id, text; other columns are ignored) are equal but for the kind and length of white space.

    One row per input row: doc_id, keep_id (the smallest id with this text), group_size, kept and text_sha256 (of the
    normalised text). A null text counts as empty. Of rows that repeat id and text, one is kept; a null id stays only if all of
    its group are null.
    """
    rows = docs.select("doc_id", normalised().alias("text")).withColumn("hash", F.xxhash64("text"))
    leading = F.substring(F.col("text").cast("binary"), 1, LEADING_BYTES)
    ranges = rows.repartitionByRange(leading, "hash", F.col("doc_id").asc_nulls_last())
    ordered = ranges.sortWithinPartitions(leading, "hash", "text", F.col("doc_id").asc_nulls_last())
    found = materialize(ordered.mapInArrow(
        _compare, "doc_id long, is_first boolean, keep_id long, group_size long, at_edge boolean, text_sha256 string"
    ).withColumn("range", F.spark_partition_id()))

    # Two hashes for each range at most, so this table is small whatever the corpus is.
    parts = found.filter("at_edge and is_first")
    best = F.min(F.struct(F.col("keep_id").isNull(), "keep_id", "range"))
    whole = parts.groupBy("text_sha256").agg(best.alias("best"), F.sum("group_size").alias("whole_size"))
    joined = found.join(F.broadcast(whole), "text_sha256", "left")
    in_first_range = F.col("best").isNull() | (F.col("range") == F.col("best.range"))
    return joined.select(
        "doc_id", F.when(F.col("best").isNull(), F.col("keep_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"), (F.col("is_first") & in_first_range).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `exact_copies` keeps, with all their columns; of rows that repeat id and text, any one."""
    kept = exact_copies(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    rows = docs.withColumn("_text_sha", F.sha2(normalised(), 256))
    same = F.col("_text_sha").eqNullSafe(F.col("_sha")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_sha"]).drop("_text_sha")


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies over the whole documents table."""
    return exact_copies(read_table(spark, folder, "documents"))


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
