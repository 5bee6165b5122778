"""Remove byte strings that an earlier document already has, by grouping hashes of strings at the places of a difference cover.

A byte goes if it lies in a string of MATCH bytes that also starts in a document with a smaller id. Strings are told apart
by their hashes, which are dealt into buckets and grouped a bucket at a time, so no task holds more than its bucket.

Moving the hash of every string would take many times the size of the text. A difference cover avoids that: of every PERIOD
places of a document only those in COVER are sampled, yet any two places have a common shift, below PERIOD, that takes
both to sampled ones. So two equal strings of MATCH bytes share a sampled string of MATCH - PERIOD + 1 bytes. The first
pass groups the sample alone and marks what several documents share. The second takes only strings that reach a marked
place, by all MATCH bytes.

A task counts a string once for all its documents before it passes it on, so a passage that millions of documents
share weighs no more than one entry for each task's share of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.llm import words as W
from lowrank.session import materialize
from lowrank.sources.tables import read_table

MATCH = 50
#: Every number below PERIOD is a difference of two members of COVER, modulo PERIOD.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
SAMPLE = MATCH - PERIOD + 1
#: Text for each bucket, and suffixes that a task gathers before it passes them on.
BUCKET_BYTES, MOST_BUCKETS = 5 << 20, 20_000
GATHER = 1_500_000
#: Whole suffixes are sorted in so many rounds, each with its share of the buckets, to bound what is moved at once.
ROUNDS = 2
#: Documents without an id come last. A document has fewer than 2^31 bytes, as any Spark string.
LAST = (1 << 63) - 1

_SUFFIXES = "bucket int, ids binary, tags binary, counts binary, hashes binary, places binary, settled boolean"
#: Bytes kept of a string's hash beside its bucket. Marking the sample may err on the safe side, the last sort may not.
MARK_WIDTH, MATCH_WIDTH = 4, 7
_PLACES = "id long, tag int, places binary"


def _pack(values: np.ndarray, width: int) -> bytes:
    """Whole numbers by their lowest `width` bytes, all first bytes first, which compresses well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel().view(np.int64)


def _met(ids: np.ndarray, hashes: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which strings another id has too (or a smaller id, if `earlier`), and one place of each different string."""
    order = np.argsort(hashes)
    own, value = ids[order], hashes[order]
    first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
    group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    least = np.minimum.reduceat(own, first)
    out = np.zeros(len(ids), bool)
    out[order] = own > least[group] if earlier else (np.maximum.reduceat(own, first) > least)[group]
    return out, order[first]


def _rows(bucket: np.ndarray, ids: np.ndarray, tags: np.ndarray, hashes: np.ndarray, places: np.ndarray, width: int,
          settled: bool) -> pa.RecordBatch:
    """One row for each bucket; the suffixes come in document order."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
    columns: list[list] = [[] for _ in range(7)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        at = order[a:b]
        own, tag, place = ids[at], tags[at], places[at]
        new = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (tag[1:] != tag[:-1]))))
        packed = (_pack(own[new], 8), _pack(tag[new], 2), _pack(np.diff(np.append(new, len(at))), 4),
                  b"" if settled else _pack(hashes[at], width), _pack(np.diff(place, prepend=0), 8))
        for column, value in zip(columns, (int(bucket[a]), *packed, settled), strict=True):
            column.append(value)
    kinds = (pa.int32(), *[pa.binary()] * 5, pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["bucket", "ids", "tags", "counts", "hashes", "places", "settled"])


def _pass_on(found: list[tuple], buckets: int, width: int, earlier: bool) -> Iterator[pa.RecordBatch]:
    """Settle within the gathered documents what can be settled, and pass on one suffix for each such string."""
    ids, tags, hashes, places = (np.concatenate(x) for x in zip(*found, strict=True))
    settled, one_each = _met(ids, hashes, earlier)
    rest = ~settled
    rest[one_each] |= not earlier  # other tasks must still learn that the string exists
    bucket = (hashes.view(np.uint64) % np.uint64(buckets)).astype(np.uint16)
    hashes = hashes >> 8 * (8 - width)
    for some, done in ((rest, False), (settled, True)):
        some = np.flatnonzero(some)
        if len(some):
            part = np.full(len(some), bucket[some[0]]) if done else bucket[some]
            yield _rows(part, ids[some], tags[some], hashes[some], places[some], width, done)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as zstd frames, which halves what a join has to move."""
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        texts = [(x or "").encode() for x in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["tag"], batch["doc_id"], pa.array([codec.compress(x, asbytes=True) for x in texts], pa.binary()),
             pa.array([len(x) for x in texts], pa.int64())], ["id", "tag", "doc_id", "packed", "size"])


def _text(batch: pa.RecordBatch) -> pa.Array:
    if "text" in batch.schema.names:
        return batch["text"]
    codec = pa.Codec("zstd")
    return pa.array([codec.decompress(x.as_buffer(), size, asbytes=True) if size else b""
                     for x, size in zip(batch["packed"], batch["size"].to_pylist(), strict=True)], pa.large_binary()).cast(pa.large_string())


def _suffixes(pick: Callable, length: int, buckets: int, width: int, earlier: bool, rounds: int, turn: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids, tags = batch["id"].to_numpy(), batch["tag"].to_numpy()
            for piece in W.pieces(_text(batch)):
                owner, starts = pick(piece, batch)
                hashes = W.hash_runs(piece.data, starts, starts + length, W.CASED_CODE).view(np.int64)
                if rounds > 1:
                    now = np.flatnonzero((hashes & 0xFFFF) % rounds == turn)
                    owner, starts, hashes = owner[now], starts[now], hashes[now]
                rows = owner + piece.first
                found.append((ids[rows], tags[rows], hashes, starts - piece.offsets[owner]))
                size += len(starts)
                if size >= GATHER:
                    yield from _pass_on(found, buckets, width, earlier)
                    found, size = [], 0
        if size:
            yield from _pass_on(found, buckets, width, earlier)
    return run


def _sampled(piece: W.Piece, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The cover sample of each document: every place from which SAMPLE bytes follow."""
    reach = np.maximum(np.diff(piece.offsets) - SAMPLE + 1, 0)
    counts = reach // PERIOD * len(COVER) + np.searchsorted(COVER, reach % PERIOD)
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    turn, member = np.divmod(number, len(COVER))
    return owner, turn * PERIOD + np.array(COVER)[member] + piece.offsets[owner]


def _places(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """The marked places of a document, from one or several packed lists without common places."""
    lists = batch["places"][row].as_py() or []
    return np.concatenate([np.cumsum(_unpack(x, 4)) for x in lists]) if lists else np.empty(0, np.int64)


def _near_marked(piece: W.Piece, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Places from which MATCH bytes follow and hold a marked sample."""
    owners, starts = [], []
    for row, (begin, end) in enumerate(zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist(), strict=True)):
        marked = np.zeros(end - begin + PERIOD + 1, np.int32)
        at = _places(batch, piece.first + row)
        np.add.at(marked, np.maximum(at - PERIOD + 1, 0), 1)
        np.add.at(marked, at + 1, -1)
        near = np.flatnonzero(np.cumsum(marked)[: max(0, end - begin - MATCH + 1)] > 0)
        owners.append(np.full(len(near), row))
        starts.append(near + begin)
    return np.concatenate(owners), np.concatenate(starts)


def _packets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _sort_bucket(buckets: int, width: int, earlier: bool) -> Callable:
    """Sort the suffixes of each bucket and send the places that the rule marks to the buckets of their documents."""
    def marked(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        ids, tags, hashes, places = [], [], [], []
        for row in rows:
            counts = _unpack(row["counts"], 4)
            ids.append(np.repeat(_unpack(row["ids"], 8), counts))
            tags.append(np.repeat(_unpack(row["tags"], 2), counts))
            places.append(np.cumsum(_unpack(row["places"], 8)))
            hashes.append(np.zeros(len(places[-1]), np.int64) if row["settled"] else _unpack(row["hashes"], width))
        id_, tag, hash_, place = (np.concatenate(x) for x in (ids, tags, hashes, places))
        if not rows[0]["settled"]:
            hit = _met(id_, hash_, earlier)[0]
            id_, tag, hash_, place = id_[hit], tag[hit], hash_[hit], place[hit]
        if len(id_):
            home = (W.mix(id_.view(np.uint64) + W.mix(tag)) % np.uint64(buckets)).astype(np.uint16)
            yield _rows(home, id_, tag, hash_, place, width, True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count()  # settled packets need no others and are taken one at a time
        for _, rows in groupby(_packets(batches), lambda row: (row["bucket"], next(number) if row["settled"] else -1)):
            yield from marked(list(rows))
    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document with marked places: all of them, ascending."""
    for _, packets in groupby(_packets(batches), itemgetter("bucket")):
        parts = [(_unpack(x["ids"], 8), _unpack(x["tags"], 2), _unpack(x["counts"], 4), np.cumsum(_unpack(x["places"], 8)))
                 for x in packets]
        ids, tags, counts, places = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((tags, ids))
        new = np.ones(len(order), bool)
        new[1:] = (ids[order][1:] != ids[order][:-1]) | (tags[order][1:] != tags[order][:-1])
        owner = np.empty(len(order), np.int64)
        owner[order] = np.cumsum(new) - 1
        places |= np.repeat(owner << 31, counts)  # a place has fewer than 32 bits
        places.sort()
        edges = np.searchsorted(places, np.arange(new.sum() + 1) << 31)
        places &= (1 << 31) - 1
        packed = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            steps = np.diff(places[a:b], prepend=0)
            steps = np.concatenate((steps[:1], steps[1:][steps[1:] > 0]))  # rows with one id and text mark the same places
            packed.append(_pack(steps, 4))
        first = order[new]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[first]), pa.array(tags[first], pa.int32()), pa.array(packed, pa.binary())], ["id", "tag", "places"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, starts, ends, bounds = [], [], [], [0]
        for row, text in enumerate(_text(batch)):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            steps = np.zeros(len(data) + 1, np.int64)
            if batch["copied"][row].as_py() and len(data) >= MATCH:
                steps[0] = 1
            else:
                at = _places(batch, row)
                steps[at] += 1
                steps[at + MATCH] -= 1
            gone = np.cumsum(steps)[:-1] > 0
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
            starts.append(edges[::2])
            ends.append(edges[1::2])
            bounds.append(bounds[-1] + len(edges) // 2)
            kept.append(data[~gone].tobytes())
        if kept:
            spans = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (starts, ends)], ["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)],
                ["doc_id", "kept", "removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from `docs` (doc_id, text) the strings that earlier documents have.

    One row per input row: doc_id, kept (the UTF-8 bytes that are left; a removed string may begin or end inside a
    character) and removed (start and end byte of each removed run, ascending). A null text is empty. Rows with the same id do not remove from each other; rows without an id come after all others.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST)).alias("id"),
                       F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int").alias("tag"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(max(8, size // BUCKET_BYTES), MOST_BUCKETS)

    def marked(source: DataFrame, pick: Callable, length: int, width: int, earlier: bool,
               rounds: int = 1, turn: int = 0) -> DataFrame:
        suffixes = source.mapInArrow(_suffixes(pick, length, buckets, width, earlier, rounds, turn), _SUFFIXES)
        hits = suffixes.repartition(buckets, "bucket").sortWithinPartitions("settled", "bucket").mapInArrow(
            _sort_bucket(buckets, width, earlier), _SUFFIXES)
        found = materialize(hits.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
            _by_document, _PLACES).withColumn("places", F.array("places")))
        found.count()  # Spark holds on to the last query, and with it to the shuffled suffixes
        spark.sparkContext._jvm.System.gc()  # lets it delete them before the next ones come
        return found

    shared = marked(rows.select("id", "tag", "text"), _sampled, SAMPLE, MARK_WIDTH, False)

    # Of equal texts only the first is compared further; the others go as a whole.
    texts = rows.select("id", "tag", F.xxhash64("text").alias("key"), F.hash("text").alias("other"))
    firsts = texts.groupBy("key", "other").agg(F.min("id").alias("first"))
    copies = materialize(texts.join(firsts, ["key", "other"]).filter("id > first").select("id", "tag").distinct())

    packed = rows.select("id", "tag", "doc_id", "text").mapInArrow(
        _compress, "id long, tag int, doc_id long, packed binary, size long")
    near = packed.join(shared.join(copies, ["id", "tag"], "left_anti"), ["id", "tag"])
    turns = [marked(near, _near_marked, MATCH, MATCH_WIDTH, True, ROUNDS, turn) for turn in range(ROUNDS)]
    earlier = reduce(DataFrame.unionByName, turns).groupBy("id", "tag").agg(F.flatten(F.collect_list("places")).alias("places"))
    earlier = earlier.withColumn("copied", F.lit(False))
    copies = copies.select("*", F.lit(None).cast("array<binary>").alias("places"), F.lit(True).alias("copied"))
    return packed.join(earlier.unionByName(copies), ["id", "tag"], "left").select("doc_id", "packed", "size", "places", "copied").mapInArrow(
        _remove, "doc_id long, kept binary, removed array<struct<start: long, end: long>>")


def digests(left: DataFrame) -> DataFrame:
    """Sizes and checksum of what `without_repeats` returns: n_bytes, n_removed, n_spans and kept_sha256 for each row."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return left.select("doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and checksum of every document without the strings of documents before it."""
    return digests(without_repeats(read_table(spark, folder, "documents")))
