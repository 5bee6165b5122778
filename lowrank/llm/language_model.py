"""Score documents with a byte model: prediction by partial matching, trained on the corpus.

A document is read as its words (lower-case A-Z), a space after each, and an end mark. The model counts which
byte follows each context of up to ORDER bytes, over all training documents. A byte that the longest known
context has seen gets its share there; otherwise the model escapes to the next shorter context, where the
symbols already ruled out are excluded, down to even chances for all bytes left. Each symbol
of a context gives up half a count to the escape.

Every context and symbol counts, however rare, so the model grows with the corpus and no task holds all of it. Documents
are taken in chunks. The different codes of a chunk (a byte with the ORDER bytes before it) go to parts of the model, dealt
by the SHARED bytes before the predicted one. A part thus has all counts of its longer contexts; the shorter ones are
as few as the alphabet allows and are sent to all parts. The chances then return to the chunk.

Beside it stands an add-one unigram score over words. Words that make up at least 1 / MOST_KEPT of all are sent to every
task; all others are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.llm import words as W
from lowrank.session import materialize
from lowrank.sources.tables import read_table

ORDER = 6
MOST_KEPT = 1 << 20
END = 10
#: Contexts shorter than SHARED bytes are known to every part of the model.
SHARED = 4
#: The fewest parts of the model, and the training words that each stands for in a large corpus.
LEAST_PARTS, PART_WORDS = 256, 1_000_000
#: Text in a chunk, whose codes are sorted in memory.
CHUNK_BYTES = 16 << 20
#: A chunk's codes are put in order in so many steps, each for a share of the parts.
SHARES = 16
#: How hard zstd works on what is written and moved most: texts, codes and chances.
PACK_LEVEL = 6
_LOW = (1 << 8 * SHARED) - 1
_RECENT = 1 << 20
#: Bits of a code beside the SHARED bytes.
_REST = 8 * (ORDER + 1 - SHARED)


class Level(NamedTuple):
    """Contexts of one length, ascending, with what was seen after each, the sum and number of kept symbols, and the
    sum that those symbols have one level below; and the kept symbols (context and byte as one number) with counts."""

    contexts: np.ndarray
    totals: np.ndarray
    kept: np.ndarray
    kinds: np.ndarray
    below: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted number in ascending `values`, and whether it is there."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def build_levels(contexts: list[tuple[np.ndarray, np.ndarray]], grams: list[tuple[np.ndarray, np.ndarray]],
                 shorter: Sequence[Level] = ()) -> list[Level]:
    """The model from (context, total) and (context and byte, count) of each context length, shortest first, on top of `shorter`."""
    levels = list(shorter)
    for (context, total), (gram, count) in zip(contexts, grams, strict=True):
        order = np.argsort(context)
        context, total = context[order], total[order]
        order = np.argsort(gram)
        gram, count = gram[order], count[order].astype(float)
        owner, _ = _find(context, gram >> 8)
        below = np.zeros(len(gram))
        if levels:
            at, there = _find(levels[-1].grams, gram & ((1 << (8 * len(levels))) - 1))
            below[there] = levels[-1].counts[at[there]]
        sums = [np.bincount(owner, weights, len(context)) for weights in (count, np.ones(len(gram)), below)]
        levels.append(Level(context, total.astype(float), *sums, gram, count))
    return levels


def log_chances(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of the last byte of each code after the bytes before it."""
    out, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
    ruled_out, ruled_sum = np.zeros(len(codes)), np.zeros(len(codes))
    for length in range(len(levels) - 1, -1, -1):
        level = levels[length]
        gram = codes & ((1 << (8 * (length + 1))) - 1)
        at, known = _find(level.contexts, gram >> 8)
        use = np.flatnonzero(open_ & known)
        at, gram = at[use], gram[use]
        kinds = level.kinds[at] - ruled_out[use]
        whole = level.totals[at] - ruled_sum[use]
        place, seen = _find(level.grams, gram)
        escape = level.totals[at] - level.kept[at] + kinds / 2
        share = np.where(seen, level.counts[place] - 0.5 if len(level.counts) else 0.0, escape)
        with np.errstate(divide="ignore", invalid="ignore"):
            out[use] += np.where(whole > 0, np.log10(share / whole), 0.0)
        open_[use[seen]] = False
        ruled_out[use], ruled_sum[use] = level.kinds[at], level.below[at]
    out[open_] -= np.log10(256 - ruled_out[open_])
    return out


def _codes(piece: W.Piece, words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict with the ORDER bytes before it as one number, and each document's first plus the end."""
    counts = np.diff(words.bounds)
    lengths = words.ends - words.starts + 1
    sizes = np.diff(np.concatenate(([0], np.cumsum(lengths)))[words.bounds])
    firsts = np.concatenate(([0], np.cumsum(sizes + ORDER + 1)))
    text = np.full(int(firsts[-1]), 32, np.uint8)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.cumsum(lengths) - lengths + (owner + 1) * ORDER + owner
    inside = lengths - 1
    step = np.arange(int(inside.sum())) - np.repeat(np.cumsum(inside) - inside, inside)
    text[np.repeat(place, inside) + step] = W.LOWER[piece.data[np.repeat(words.starts, inside) + step]]
    text[firsts[1:] - 1] = END
    for pad in range(ORDER):
        text[firsts[:-1] + pad] = END
    codes = np.zeros(len(text) - ORDER if len(text) else 0, np.int64)
    for shift in range(ORDER + 1):
        codes = (codes << 8) | text[shift : shift + len(codes)]
    real = np.ones(len(codes), bool)
    for pad in range(ORDER):  # codes that would predict the padding of the next document
        real[firsts[1:-1] - ORDER + pad] = False
    return codes[real], firsts - ORDER * np.arange(len(firsts))


def _tally(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    value, which = np.unique(np.concatenate(values), return_inverse=True)
    return value, np.bincount(which, np.concatenate(counts), len(value)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of training texts, counted for a few megabytes at a time."""
    for batch in batches:
        for piece in W.pieces(batch["text"], 1 << 22):
            value, count = np.unique(W.words_of(piece).hashes.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(count)], ["value", "n"])


def _turned(codes: np.ndarray) -> np.ndarray:
    """Codes with the SHARED bytes in front, by which parts are dealt, so that a part's codes lie close together."""
    return (codes >> 8 & _LOW) << _REST | codes >> 8 * (SHARED + 1) << 8 | codes & 255


def _turned_back(turned: np.ndarray) -> np.ndarray:
    return (turned >> 8 & (1 << _REST - 8) - 1) << 8 * (SHARED + 1) | turned >> _REST << 8 | turned & 255


def _compressed(data: bytes, level: int = PACK_LEVEL) -> bytes:
    return pa.Codec("zstd", compression_level=level).compress(data, asbytes=True)


def _pack(values: np.ndarray, level: int = 1) -> bytes:
    """Whole numbers, compressed. Bytes of equal weight stand together, most of them zero; counts gain nothing from a higher level."""
    return _compressed(values.view(np.uint8).reshape(-1, 8).T.tobytes(), level)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * count, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def _pack_codes(ascending: np.ndarray) -> bytes:
    return _pack(np.diff(ascending, prepend=0), PACK_LEVEL)


def _unpack_codes(packed: bytes, count: int) -> np.ndarray:
    return np.cumsum(_unpack(packed, count))


#: Rows of a chunk: its packets of codes, with their number and what is known of each, and its packed documents, which have no part.
_CHUNKS = "chunk long, part int, size long, codes binary, numbers binary, documents binary"


def _rows(count: int, **columns: list) -> pa.RecordBatch:
    """Rows of a table of chunks; columns that are not given are null."""
    kinds = {"chunk": pa.int64(), "part": pa.int32(), "size": pa.int64(), "codes": pa.binary(), "numbers": pa.binary(), "documents": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(columns.get(x, [None] * count), kind) for x, kind in kinds.items()], list(kinds))


def _pack_documents(docs: pa.RecordBatch) -> bytes:
    """Some documents as a compressed Arrow stream. Whole texts are written once and moved once, so their size counts."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=PACK_LEVEL))
    with pa.ipc.new_stream(sink, docs.schema, options=options) as stream:
        stream.write_batch(docs)
    return sink.getvalue().to_pybytes()


def _unpack_documents(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys below 2^32 and the sum of each one's counts, which stay below 2^31."""
    both = np.sort(keys << 31 | counts)
    keys = both >> 31
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(both & ((1 << 31) - 1), first) if len(first) else first


def _different(marked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different codes in ascending order with their counts in training texts, for a million bytes at a time.

    `marked` has a code for each byte, times two, plus one in training texts. It is sorted in place.
    """
    for at in range(0, len(marked), 1 << 20):
        some = marked[at : at + (1 << 20)]
        some.sort()
        first = np.flatnonzero(np.diff(some >> 1, prepend=-1))
        yield some[first] >> 1, np.add.reduceat(some & 1, first)


def _by_share(code: np.ndarray, count: np.ndarray, parts: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes and counts, split into SHARES by their part of the model."""
    share = (W.mix(code >> _REST) % np.uint64(parts) % np.uint64(SHARES)).astype(np.uint8)
    order = np.argsort(share, kind="stable")
    edges = np.cumsum(np.bincount(share, minlength=SHARES))[:-1]
    return list(zip(np.split(code[order], edges), np.split(count[order].astype(np.uint32), edges), strict=True))


def _packets_of(chunk: int, gathered: list[list[tuple[np.ndarray, np.ndarray]]], parts: int) -> Iterator[pa.RecordBatch]:
    """The different codes of a chunk by part, with their counts in training texts, and in part -1 the codes of SHARED bytes.

    Only one share of the parts is put in order at a time.
    """
    low = np.empty(0, np.int64), np.empty(0, np.int64)
    for share in zip(*gathered, strict=True):
        code, count = (np.concatenate(x) for x in zip(*share, strict=True))
        if not len(code):
            continue
        order = np.argsort(code, kind="stable")
        code, count = code[order], count[order].astype(np.int64)
        first = np.flatnonzero(np.diff(code, prepend=-1))
        code, count = code[first], np.add.reduceat(count, first)
        trained = count > 0
        low = _sums(np.concatenate((low[0], _turned_back(code[trained]) & _LOW)), np.concatenate((low[1], count[trained])))
        part = (W.mix(code >> _REST) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
        order = np.argsort(part, kind="stable")
        code, count, part = code[order], count[order], part[order]
        edges = [*np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1)).tolist(), len(part)]
        yield _packed(chunk, [(int(part[a]), code[a:b], count[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)])
    yield _packed(chunk, [(-1, *low)])


def _packed(chunk: int, packets: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return _rows(len(packets), chunk=[chunk] * len(packets), part=[x[0] for x in packets], size=[len(x[1]) for x in packets],
                 codes=[_pack_codes(x[1]) for x in packets], numbers=[_pack(x[2]) for x in packets])


def _chunks(parts: int) -> Callable:
    """The documents with their chunk, and the codes of each chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, gathered = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            trained = ~batch["held_out"].fill_null(True).to_numpy(zero_copy_only=False)
            for piece in W.pieces(batch["text"], 1 << 20):
                codes, firsts = _codes(piece, W.words_of(piece))
                at = slice(piece.first, piece.first + len(firsts) - 1)
                docs = batch.select(["doc_id", "text_key", "held_out", "text"])[at]
                marked = _turned(codes) << 1 | np.repeat(trained[at], np.diff(firsts))
                gathered += (_by_share(code, count, parts) for code, count in _different(marked))
                size += len(codes)
                yield _rows(1, chunk=[chunk], documents=[_pack_documents(docs)])
                if size >= CHUNK_BYTES:
                    yield from _packets_of(chunk, gathered, parts)
                    chunk, size, gathered = chunk + 1, 0, []
        if gathered:
            yield from _packets_of(chunk, gathered, parts)
    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_arrays(
                [pa.array(_unpack_codes(row["codes"], row["size"])), pa.array(_unpack(row["numbers"], row["size"]))], ["value", "n"])


def _levels(code: np.ndarray, count: np.ndarray, lengths: range, shorter: Sequence[Level] = ()) -> list[Level]:
    """The model of the given context lengths from codes and their counts."""
    code, count = code[count > 0], count[count > 0]
    grams = [_tally([code & ((1 << (8 * (length + 1))) - 1)], [count]) for length in lengths]
    return build_levels([_tally([value >> 8], [n]) for value, n in grams], grams, shorter)


def _packets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches where another chunk begins, and between a chunk's chances and its documents."""
    for batch in batches:
        kind = batch["part"].is_null().to_numpy(zero_copy_only=False)
        chunk = batch["chunk"].to_numpy()
        cuts = np.flatnonzero((chunk[1:] != chunk[:-1]) | (kind[1:] != kind[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(chunk)], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score `docs` (doc_id, text) after learning from those that are not held out.

    One row per input row: doc_id, held_out, n_tokens (words and the end), n_known (tokens met in training),
    train_tokens, base_score (add-one unigrams) and score (the byte model), both log10 probabilities. A null or
    empty text is an end mark alone.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), held_out.alias("held_out"))
    training = docs.filter("not held_out")
    vocabulary = materialize(training.select("text").mapInArrow(_count, "value long, n long")
                             .groupBy(F.col("value").alias("word")).agg(F.sum("n").alias("n")))
    ends = training.count()
    tokens, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    frequent = max(1, -(-tokens // MOST_KEPT))
    common = vocabulary.filter(F.col("n") >= frequent).toArrow().sort_by("word")
    words_sent = spark.sparkContext.broadcast((common["word"].to_numpy(), common["n"].to_numpy()))

    parts = max(LEAST_PARTS, tokens // PART_WORDS)
    chunks = materialize(docs.mapInArrow(_chunks(parts), _CHUNKS))
    low = chunks.filter("part = -1").select("size", "codes", "numbers").mapInArrow(_unpacked, "value long, n long")
    low = low.groupBy("value").agg(F.sum("n").alias("n")).filter("n > 0").toArrow()
    shorter = spark.sparkContext.broadcast(_levels(low["value"].to_numpy(), low["n"].to_numpy(), range(SHARED)))

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packets in groupby(_packets(batches), lambda row: row["part"]):
            rows = list(packets)
            codes = [_turned_back(_unpack_codes(row["codes"], row["size"])) for row in rows]
            code, which = np.unique(np.concatenate(codes), return_inverse=True)
            count = np.bincount(which, np.concatenate([_unpack(row["numbers"], row["size"]) for row in rows]), len(code))
            found = log_chances(code, _levels(code, count, range(SHARED, ORDER + 1), shorter.value))[which]
            ends = np.cumsum([len(x) for x in codes])
            yield _rows(len(rows), chunk=[row["chunk"] for row in rows], part=[row["part"] for row in rows],
                        size=[row["size"] for row in rows], codes=[row["codes"] for row in rows],
                        numbers=[_compressed(x.tobytes()) for x in np.split(found, ends[:-1])])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = words_sent.value
        chunk, codes_known, found = None, np.empty(0, np.int64), np.empty(0)
        packets: list[tuple[np.ndarray, np.ndarray]] = []
        keys, known = np.full(_RECENT, -1, np.int64), np.zeros(_RECENT)
        for batch in _by_chunk(batches):
            if batch["part"][0].is_valid:
                if batch["chunk"][0].as_py() != chunk:
                    chunk, packets = batch["chunk"][0].as_py(), []
                packets += [(_turned_back(_unpack_codes(x["codes"], x["size"])), np.frombuffer(pa.decompress(x["numbers"], 8 * x["size"], "zstd")))
                            for x in batch.to_pylist()]
                continue
            if packets:
                codes_known, found = (np.concatenate(x) for x in zip(*packets, strict=True))
                order = np.argsort(codes_known)
                codes_known, found, packets = codes_known[order], found[order], []
            for docs in map(_unpack_documents, batch["documents"]):
                for piece in W.pieces(docs["text"]):
                    words = W.words_of(piece)
                    codes, firsts = _codes(piece, words)
                    slots = (W.mix(codes) & np.uint64(_RECENT - 1)).astype(np.int64)
                    each = known[slots]
                    new = np.flatnonzero(keys[slots] != codes)
                    value, which = np.unique(codes[new], return_inverse=True)
                    got = found[np.searchsorted(codes_known, value)]
                    each[new] = got[which]
                    keys[slots[new]], known[slots[new]] = codes[new], each[new]
                    total = np.add.reduceat(each, firsts[:-1])

                    place, there = _find(common, words.hashes.view(np.int64))
                    logs = np.where(there, np.log10(counts[place] + 1.0) if len(counts) else 0.0, 0.0)
                    base = np.diff(np.concatenate(([0], np.cumsum(logs)))[words.bounds])
                    n_common = np.diff(np.concatenate(([0], np.cumsum(there)))[words.bounds])
                    rare = np.concatenate(([0], np.cumsum(~there)))[words.bounds].astype(np.int32)
                    at = slice(piece.first, piece.first + len(total))
                    yield pa.RecordBatch.from_arrays(
                        [*(docs[name][at] for name in ("doc_id", "text_key", "held_out")), pa.array(np.diff(words.bounds) + 1),
                         pa.array(n_common), pa.array(base), pa.array(total),
                         pa.ListArray.from_arrays(rare, pa.array(words.hashes[~there].view(np.int64)))],
                        ["doc_id", "text_key", "held_out", "n_tokens", "n_common", "base", "score", "rare"])

    answers = chunks.filter("part >= 0").repartition("part").sortWithinPartitions("part").mapInArrow(chances, _CHUNKS)
    together = chunks.filter("part is null").unionByName(answers).repartition("chunk")
    scored = materialize(together.sortWithinPartitions("chunk", F.col("part").isNull()).mapInArrow(
        scores, "doc_id long, text_key long, held_out boolean, n_tokens long, n_common long, base double, score double, rare array<long>"))
    rare = scored.filter("size(rare) > 0").dropDuplicates(["text_key"]).select("text_key", F.explode("rare").alias("word"))
    rare = rare.join(vocabulary, "word").groupBy("text_key").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"))
    end = float(np.log10(ends + 1))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))
    return scored.drop("rare").join(rare, "text_key", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and unigram scores of every document; a seventh of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score(read_table(spark, folder, "documents"), held_out)
