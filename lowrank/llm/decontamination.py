"""Find benchmark items inside documents by SimHash of item-sized windows.

Every item has a 128-bit SimHash of its five-word shingles. Windows of a document, as long as an item, are
fingerprinted the same way and looked up in a multi-index: the fingerprint is cut into 16 blocks of 8 bits, and
two that differ in at most 31 bits must have a block that differs in one bit or none, so no item within that radius is
missed. Candidates are confirmed by the weighted Jaccard similarity of their shingles, repeats counted.

A window that shares no shingle with any item cannot be similar. So only windows that line up with
a shared shingle are fingerprinted, which leaves nothing to do for nearly all text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.llm import words as W
from lowrank.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS, RADIUS = 16, 31
#: Benchmark text that one pass over the documents takes; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20

_MATCHES = "doc_id long, item_id long, similarity double, first_word long, n_words long"


class Items(NamedTuple):
    """Benchmark items: ids, words in each, fingerprints; their shingles with `bounds`; and the same shingles
    in ascending order with the item and the place of each."""

    ids: np.ndarray
    lengths: np.ndarray
    prints: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray
    ordered: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    block_items: list[tuple[np.ndarray, np.ndarray]]


def _print(shingles: np.ndarray) -> np.ndarray:
    """The 128-bit SimHash of some shingles, as 16 bytes."""
    bits = np.unpackbits(np.stack((shingles, W.mix(shingles + np.uint64(5))), axis=1).view(np.uint8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles))


def index_items(ids: list[int], texts: list[str]) -> Items:
    parts, bounds, lengths = [], [0], []
    for piece in W.pieces(pa.array(texts, pa.large_string())):
        words = W.words_of(piece)
        shingles, edges = W.shingles(words.hashes, words.bounds, SHINGLE_WORDS)
        parts.append(shingles)
        bounds += (edges[1:] + bounds[-1]).tolist()
        lengths += np.diff(words.bounds).tolist()
    shingles, bounds = np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array(bounds)
    owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
    order = np.argsort(shingles, kind="stable")
    prints = np.array([_print(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], np.uint8).reshape(-1, BLOCKS)
    near = np.array([0, *(1 << np.arange(8))], np.uint8)  # a block as it is, and with each bit flipped
    blocks = []
    for block in range(BLOCKS):
        values = (prints[:, block, None] ^ near).ravel()
        by_value = np.argsort(values, kind="stable")
        blocks.append((np.searchsorted(values[by_value], np.arange(257)), np.repeat(np.arange(len(ids)), 9)[by_value]))
    return Items(np.array(ids), np.array(lengths), prints, shingles, bounds, shingles[order], owner[order],
                 (np.arange(len(shingles)) - bounds[owner])[order], blocks)


def _similarity(one: np.ndarray, other: np.ndarray) -> float:
    values, which = np.unique(np.concatenate((one, other)), return_inverse=True)
    x = np.bincount(which[: len(one)], minlength=len(values))
    y = np.bincount(which[len(one) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum()))


def _windows(shingles: np.ndarray, items: Items) -> set[tuple[int, int]]:
    """First word and length of the windows of one document that line up with a shingle of an item."""
    low = np.searchsorted(items.ordered, shingles, "left")
    counts = np.searchsorted(items.ordered, shingles, "right") - low
    hits = np.repeat(np.arange(len(shingles)), counts)
    at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(hits))
    starts = np.maximum(hits - items.place[at], 0)
    return set(zip(starts.tolist(), items.lengths[items.owner[at]].tolist(), strict=True))


def _search(shingles: np.ndarray, items: Items) -> dict[int, tuple[float, int, int]]:
    """The items that one document holds, with similarity, first word and length of the best window."""
    found: dict[int, tuple[float, int, int]] = {}
    for start, length in _windows(shingles, items):
        window = shingles[start : start + max(1, length - SHINGLE_WORDS + 1)]
        mark = _print(window)
        near = np.unique(np.concatenate([of[edges[v] : edges[v + 1]] for v, (edges, of) in zip(mark.tolist(), items.block_items, strict=True)]))
        far = np.unpackbits(items.prints[near] ^ mark, axis=1).sum(axis=1)
        for item in near[far <= RADIUS].tolist():
            alike = _similarity(window, items.shingles[items.bounds[item] : items.bounds[item + 1]])
            if alike >= SIMILARITY:
                found[item] = max(found.get(item, (0.0, 0, 0)), (alike, -start, length))
    return found


def _scan(texts: pa.Array, items: Items) -> Iterator[tuple[int, dict[int, tuple[float, int, int]]]]:
    """Rows with an item in their text."""
    seen = np.zeros(1 << 20, dtype=bool)  # shingles of items by their last 20 bits
    seen[items.shingles & np.uint64(0xFFFFF)] = True
    for piece in W.pieces(texts):
        words = W.words_of(piece)
        shingles, bounds = W.shingles(words.hashes, words.bounds, SHINGLE_WORDS)
        maybe = np.flatnonzero(seen[shingles & np.uint64(0xFFFFF)])
        maybe = maybe[np.isin(shingles[maybe], items.shingles)]
        for row in np.unique(np.searchsorted(bounds, maybe, "right") - 1).tolist():
            if found := _search(shingles[bounds[row] : bounds[row + 1]], items):
                yield piece.first + row, found


def _passes(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in parts of about PASS_BYTES, each indexed on the driver."""
    items = benchmark.select("item_id", F.lower("text").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // PASS_BYTES
    for part in range(count):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(count)) == part).collect()
        yield index_items([r.item_id if r.item_id is not None else -1 for r in rows], [r.text for r in rows])


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) found in `docs` (doc_id, text), whatever the letter case.

    One row per document row and item: doc_id, item_id, similarity, and the first word and length of the best
    window. Documents without a match have no row. Null and wordless texts match nothing.
    """
    spark, parts = docs.sparkSession, []
    rows = docs.select("doc_id", F.lower("text").alias("text"))
    for items in _passes(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                ids = batch["doc_id"]
                found = [(ids[row].as_py(), int(items.ids[item]), alike, -start, length)
                         for row, hits in _scan(batch["text"], items) for item, (alike, start, length) in sorted(hits.items())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[n] for f in found], kind) for n, kind in enumerate(
                        (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        parts.append(rows.mapInArrow(search, _MATCHES))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text holds no benchmark item; all columns stay."""
    spark, schema = docs.sparkSession, docs.schema
    for items in _passes(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _ in _scan(batch.column(batch.num_columns - 1), shared.value)]] = False
                yield batch.select(range(batch.num_columns - 1)).filter(pa.array(keep))

        docs = docs.select("*", F.lower("text").alias("_lowered")).mapInArrow(clean, schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
