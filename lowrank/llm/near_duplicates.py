"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct five-word shingles (lower-cased A-Z; a shorter document is one
shingle). Documents whose sets have a Jaccard similarity of at least `similarity` are linked, and a
connected component is one group of copies.

Two small collections of hashed MinHash groups, `A` and `B`, are computed per set; every pair
(A_i, B_j) is the key of a table. Eight groups of three in each collection give 64 tables of six-hash
keys from 48 MinHashes instead of 384. Collections are as large as it takes for two sets at the limit to miss
each other in all tables with a probability of at most 0.001: eight groups for 0.85, eleven for 0.8.

Equal sets are one node, whatever their number. Nodes that share a key, directly or through others, are a family. All
nodes of a family are compared on whole sets, so no link within it is lost, however many nodes share a key. Only links that
join two groups leave the task: they grow with the number of nodes, not with the square of a family. A
family too large for one task is cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.llm import words as W
from lowrank.llm.graph import components
from lowrank.session import materialize
from lowrank.sources.tables import read_table

SHINGLE_WORDS = 5
#: MinHashes in a group, and how often two sets at the limit may share no key.
GROUP_HASHES, MOST_MISSED = 3, 0.001
#: Shingles of a family that are compared in one task; two such blocks of a larger family.
BLOCK_SHINGLES = 1 << 20


def groups_for(similarity: float) -> int:
    """Groups that each collection needs: a pair is missed if all groups of one collection differ."""
    if not 0.5 <= similarity <= 1:
        raise ValueError("similarity must lie between 0.5 and 1")
    differ, count = 1 - similarity**GROUP_HASHES, 2
    while 2 * differ**count - differ ** (2 * count) > MOST_MISSED:
        count += 1
    return count


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for piece in W.pieces(texts):
        words = W.words_of(piece)
        yield piece.first, *W.distinct(*W.shingles(words.hashes, words.bounds, SHINGLE_WORDS))


def _set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(W.mix(values + np.uint64(77)), dtype=np.uint64)))
    return W.mix((sums[bounds[1:]] - sums[bounds[:-1]]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _groups(values: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """The hashed MinHash groups of each set that is not empty; shape (sets, count)."""
    out = np.zeros((len(bounds) - 1, count), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for number, seed in enumerate(W.mix(np.arange(1, count * GROUP_HASHES + 1, dtype=np.uint64))):
            hashed = values * (seed | np.uint64(1))
            hashed ^= hashed >> np.uint64(32)
            hashed *= seed | np.uint64(1)
            column = out[:, number // GROUP_HASHES]
            column[full] = W.mix(column[full] + np.minimum.reduceat(hashed, bounds[:-1][full]))
    return out.view(np.int64)


def _signatures(groups_each: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, groups = [], [], []
            for _, values, bounds in _sets(batch["text"]):
                sizes.append(np.diff(bounds))
                keys.append(_set_keys(values, bounds))
                groups.append(_groups(values, bounds, 2 * groups_each))
            if sizes:
                flat = pa.array(np.concatenate(groups).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_key"], pa.array(np.concatenate(sizes)), pa.array(np.concatenate(keys)),
                     pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, 2 * groups_each, dtype=np.int32), flat)],
                    ["doc_id", "text_key", "n_shingles", "set_key", "groups"])
    return run


def _tables(groups_each: int, tables: list[int]) -> Callable:
    """The family of every node once for each table, with the node's key there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["groups"].flatten().to_numpy().view(np.uint64).reshape(-1, 2 * groups_each)
            for table in tables:
                i, j = divmod(table, groups_each)
                key = W.mix(groups[:, i] * np.uint64(3) + groups[:, groups_each + j] + np.uint64(table))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["family"]], ["key", "family"])
    return run


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _sharing_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of the first family of each key with all others that have it; the rows come sorted by key and family.

    The first and the last key may go on in other tasks, so the key itself stands beside the families there.
    """
    key = first = None
    for batch in batches:
        keys, families = batch["key"].to_numpy(), batch["family"].to_numpy()
        if not len(keys):
            continue
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        firsts = families[starts]
        if key is None:
            yield _pairs(keys[:1], firsts[:1])
        elif keys[0] == key:
            firsts[0] = first
        firsts_of = np.repeat(firsts, np.diff(np.append(starts, len(keys))))
        others = firsts_of != families
        yield _pairs(firsts_of[others], families[others])
        key, first = keys[-1], firsts[-1]
    if key is not None:
        yield _pairs(np.array([key]), np.array([first]))


def _families(nodes: DataFrame, groups_each: int) -> DataFrame:
    """Nodes (node, n_shingles) that share keys with others, with their family and the number of blocks that it is cut into."""
    placed = nodes.select("node", "groups", "n_shingles", F.col("node").alias("family"))
    # The first tables have each group once and join most of a family; the others then lead to few new pairs.
    early = [i * (groups_each + 1) for i in range(groups_each)]
    for tables in (early, [t for t in range(groups_each * groups_each) if t not in early]):
        keyed = placed.select("groups", "family").mapInArrow(_tables(groups_each, tables), "key long, family long")
        spread = keyed.repartitionByRange("key", "family").sortWithinPartitions("key", "family")
        roots = components(spread.mapInArrow(_sharing_keys, "a long, b long")).withColumnRenamed("node", "family")
        placed = materialize(placed.join(roots, "family", "left").withColumn("family", F.coalesce("root", "family")).drop("root"))
    sizes = placed.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).filter("n > 1")
    return placed.join(sizes, "family").select("node", "family", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, values, bounds in _sets(batch["text"]):
            keys = _set_keys(values, bounds)
            same = np.flatnonzero(keys == batch["set_key"].to_numpy()[first : first + len(keys)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[same]), pa.array([values[bounds[i] : bounds[i + 1]].tobytes() for i in same], pa.binary())],
                ["node", "shingles"])


def _joining_links(sets: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of places of similar sets; together they connect all that similar pairs connect."""
    sizes = np.array([len(x) for x in sets])
    bounds, owner = np.append(0, np.cumsum(sizes)), np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    # Sets differ in at least as many shingles as there are bits that only one of them has an odd number of shingles for.
    width = 64 * max(1, int(sizes.mean()) // 32)
    odd = np.bincount(owner * width + (values % np.uint64(width)).astype(np.int64), minlength=len(sets) * width) & 1
    odd = np.packbits(odd.astype(bool)).view(np.uint64).reshape(len(sets), -1)
    different, codes = np.unique(values, return_inverse=True)
    marked = np.zeros(len(different), np.int64)

    left, left_odd = np.arange(len(sets)), odd
    while len(left) > 1:
        reached, left, left_odd = [int(left[0])], left[1:], left_odd[1:]
        for one in reached:
            both = sizes[one] + sizes[left]
            apart = np.bitwise_count(left_odd ^ odd[one]).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero(apart <= both * (1 - similarity) / (1 + similarity) + 1e-5)
            if not len(near):
                continue
            own, lengths = codes[bounds[one] : bounds[one + 1]], sizes[left[near]]
            starts = np.cumsum(lengths) - lengths
            marked[own] = 1
            shared = np.add.reduceat(marked[codes[np.repeat(bounds[left[near]] - starts, lengths) + np.arange(lengths.sum())]], starts)
            marked[own] = 0
            near = near[shared + 1e-6 >= similarity * (both[near] - shared)]
            found = left[near].tolist()
            yield from ((one, other) for other in found)
            reached += found
            left, left_odd = np.delete(left, near), np.delete(left_odd, near, axis=0)


def _compare(similarity: float) -> Callable:
    """Links between the nodes that are to be compared with each other; the rows come sorted by family and blocks."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            together = zip(*(batch[name].to_pylist() for name in ("family", "low", "high")), strict=True)
            yield from zip(together, batch["node"].to_pylist(), batch["shingles"], strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for _, group in groupby(rows(batches), lambda row: row[0]):
            nodes, sets = zip(*((node, np.frombuffer(s.as_buffer(), np.uint64)) for _, node, s in group), strict=True)
            links += ((nodes[a], nodes[b]) for a, b in _joining_links(sets, similarity))
            if len(links) > 10_000:
                yield _pairs(*np.array(links).T)
                links = []
        if links:
            yield _pairs(*np.array(links).T)
    return run


def _linked(families: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the similar nodes of each family."""
    block = F.pmod(F.xxhash64("node"), "blocks")
    met = families.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.filter("blocks = 1 or block <> other").select(
        "node", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    together = met.join(sets, "node").repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    return together.mapInArrow(_compare(similarity), "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Group the near-copies among `docs` (doc_id, text; other columns are ignored), linked from `similarity` on.

    One row per input row: doc_id, n_shingles, component_id (the smallest doc_id of its group), kept
    (whether that is its own) and text_key (Spark's xxhash64 of the text). Null and wordless texts have no shingles and stay alone. Equal rows repeat.
    """
    groups_each = groups_for(similarity)
    docs = docs.select("doc_id", "text")
    signed = materialize(docs.select("*", F.xxhash64("text").alias("text_key")).mapInArrow(
        _signatures(groups_each), "doc_id long, text_key long, n_shingles long, set_key long, groups array<long>"))
    full = signed.filter("n_shingles > 0")
    # The text that stands for a node: a copy with the smallest id; a null id counts only if there is no other.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    nodes = materialize(full.groupBy(F.col("set_key").alias("node")).agg(
        first, F.min("groups").alias("groups"), F.min("n_shingles").alias("n_shingles")).select(
        "node", "groups", "n_shingles", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key")))

    families = materialize(_families(nodes, groups_each))
    wanted = nodes.join(families.select("node"), "node")
    same = docs["doc_id"].eqNullSafe(wanted["first_id"]) & (F.xxhash64(docs["text"]) == wanted["first_key"])
    sets = docs.join(wanted, same).select("text", F.col("node").alias("set_key")).mapInArrow(
        _packed_sets, "node long, shingles binary").dropDuplicates(["node"])
    roots = components(_linked(families, sets, similarity))
    roots = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first_id")
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = roots.join(smallest, "root").select(F.col("node").alias("set_key"), "component_id")
    out = signed.drop("groups").join(groups, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies over the whole documents table."""
    return near_duplicates(read_table(spark, folder, "documents"), similarity=0.85)
