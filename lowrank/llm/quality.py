"""Document quality: plain text measures, and lines that a host repeats over many of its documents.

Navigation, notices and other boilerplate recur on a host. Every document's lines are normalised (words in
lower-case A-Z, any spacing), and for each host the distinct texts that hold a line are counted. Lines in more
than a set share of a host's texts are removed; a document that has little else is rejected. Exact copies
count once, so a copied document is not taken for boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lowrank.llm import words as W
from lowrank.session import materialize
from lowrank.sources.tables import read_table

#: A line is boilerplate in more than this share of a host's texts, and in LEAST_TEXTS of them at least.
HOST_SHARE = 0.1
LEAST_TEXTS = 20
#: A document is depleted if boilerplate makes up more than this share of its words.
MOST_REMOVED = 0.8
MIN_WORDS = 10
#: Most words, in percent, inside 5-word windows that a text repeats.
MOST_REPEATED = 20
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each document inside 5-word windows that occur there twice or more."""
    windows, edges = W.shingles(hashes, bounds, 5)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(edges))
    _, which, counts = np.unique(W.mix(windows + owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    first = (bounds[:-1] - edges[:-1])[owner] + np.arange(len(windows))
    first = first[counts[which] > 1]
    steps = np.zeros(len(hashes) + 6, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + 5, -1)
    return _sums(np.cumsum(steps)[: len(hashes)] > 0, bounds)


def _lines(piece: W.Piece, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold words, whose starts and ends are given: first byte, end byte, number of words, hash of the words."""
    line_starts, line_ends, _ = W.runs(piece.data != 10, piece.offsets)
    first_word = np.searchsorted(starts, line_starts)
    line_words = np.searchsorted(starts, line_ends) - first_word
    full = line_words > 0
    hashes = W.hash_sequences(W.hash_runs(piece.data, starts, ends), first_word[full])
    return line_starts[full], line_ends[full], line_words[full], hashes


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in W.pieces(batch["text"]):
            data, offsets = piece.data, piece.offsets
            inside = W.in_words(data)
            starts, ends, bounds = W.runs(inside, offsets)
            cased = W.hash_runs(data, starts, ends, W.CASED_CODE)

            line_starts, line_ends, line_words, lines = _lines(piece, starts, ends)
            line_bounds = np.searchsorted(line_starts, offsets)
            _, exact_bounds = W.distinct(W.hash_runs(data, line_starts, line_ends, W.CASED_CODE), line_bounds)

            count = len(offsets) - 1
            at = slice(piece.first, piece.first + count)
            yield pa.RecordBatch.from_arrays(
                [batch["host"][at], batch["text_key"][at],
                 pa.array(np.diff(bounds)), pa.array(_sums(inside & (data & 0xC0 != 0x80), offsets)),
                 pa.array(_sums(_SYMBOLS[data], offsets)), pa.array(np.diff(line_bounds) - np.diff(exact_bounds)),
                 pa.array(_repeated_words(cased, bounds)),
                 pa.ListArray.from_arrays(line_bounds.astype(np.int32), pa.array(lines.view(np.int64))),
                 pa.ListArray.from_arrays(line_bounds.astype(np.int32), pa.array(line_words))],
                ["host", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "lines", "line_words"])


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, common: pa.Array) -> pa.Array:
    """Each text without the lines whose hashes are listed for it, and without their line breaks."""
    out = []
    for piece in W.pieces(texts):
        starts, ends, _ = W.runs(W.in_words(piece.data), piece.offsets)
        first, last, _, hashes = _lines(piece, starts, ends)
        bounds = np.searchsorted(first, piece.offsets)
        for row, (begin, end) in enumerate(zip(piece.offsets[:-1], piece.offsets[1:], strict=True)):
            at = slice(bounds[row], bounds[row + 1])
            listed = common[piece.first + row]
            gone = np.isin(hashes[at].view(np.int64), listed.values.to_numpy() if listed.is_valid else [])
            keep = np.ones(end - begin, bool)
            for a, b in zip(first[at][gone] - begin, last[at][gone] - begin, strict=True):
                keep[a : b + 1] = False
            out.append(piece.data[begin:end][keep].tobytes().decode())
    return pa.array(out, pa.string())


def _judged(docs: DataFrame, host: str) -> DataFrame:
    """`docs` with `_key` (hash of the text), `_verdict` (measures and result) and `_common` (its common lines, or null)."""
    rows = docs.withColumns({"_host": F.coalesce(F.col(host).cast("string"), F.lit("")), "_key": F.xxhash64("text")})
    measured = materialize(rows.select("text", F.col("_host").alias("host"), F.col("_key").alias("text_key")).mapInArrow(
        _measure, f"host string, text_key long, {_MEASURES}, lines array<long>, line_words array<long>"
    ).dropDuplicates(["host", "text_key"]))

    lines = materialize(measured.select("host", "text_key", F.inline(F.arrays_zip("lines", "line_words")))
                        .groupBy("host", "text_key", F.col("lines").alias("line")).agg(F.sum("line_words").alias("words")))
    sizes = measured.groupBy("host").agg(F.count("*").alias("texts"))
    common = lines.groupBy("host", "line").count().filter(F.col("count") >= LEAST_TEXTS).join(sizes, "host")
    common = common.filter(F.col("count") > HOST_SHARE * F.col("texts")).select("host", "line")
    removed = lines.join(common, ["host", "line"]).groupBy("host", "text_key").agg(
        F.sum("words").alias("n_boilerplate_words"), F.collect_list("line").alias("_common"))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    gone = F.coalesce("n_boilerplate_words", F.lit(0))
    verdict = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                       (~failed & (gone <= MOST_REMOVED * F.col("n_words"))).alias("kept"), gone.alias("n_boilerplate_words"))
    verdicts = measured.drop("lines", "line_words").join(removed, ["host", "text_key"], "left").select(
        F.col("host").alias("_host"), F.col("text_key").alias("_key"), verdict.alias("_verdict"), "_common")
    return rows.join(verdicts, ["_host", "_key"])


def _cleaned() -> Column:
    listed = F.col("_common").isNotNull()
    return F.when(listed, _without_lines(F.when(listed, F.col("text")), "_common")).otherwise(F.col("text")).alias("text")


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure and judge `docs` (doc_id, text and the column `host`); other columns are ignored.

    One row per input row: doc_id, the measures, base_failed (too short or too repetitive), kept, n_boilerplate_words,
    text_key (Spark's xxhash64 of the text) and text, without its host's common lines. The measures are those of the whole
    text. A null text counts as empty and fails; documents without a host share one.
    """
    judged = _judged(docs.select("doc_id", "text", F.col(host).alias("host")), "host")
    return judged.select("doc_id", "_verdict.*", F.col("_key").alias("text_key"), _cleaned())


def good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of `docs` that `judge` keeps, without their host's common lines; all other columns stay as they are."""
    good = _judged(docs, host).filter("_verdict.kept")
    return good.select(*(_cleaned() if name == "text" else F.col(f"`{name}`") for name in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, verdict and text without common lines for each document of the whole table; its source is the host."""
    return judge(read_table(spark, folder, "documents"))
