"""Word phrases that occur together more often than their parts would by chance.

Each place in a text gives one row: the window of up to `longest` words that starts there, padded with nulls
where its piece of text ends. Only these longest windows are counted. A phrase is a prefix of the windows that
start where it does, so one ROLLUP over the window's columns sums the counts of phrases of every length.

Most windows are unique and say nothing about a frequent phrase. A phrase is at most as frequent as its rarest
word and word pair, so a first pass counts words and pairs by hash, and windows are padded from the first rare one
on. The frequent hashes travel as a bitmap of bounded size; where bits collide, a window is longer than it need be,
and its counts stay right.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowrank.llm import words as W
from lowrank.session import materialize
from lowrank.sources.tables import read_table

#: Text that is counted together in a task before its counts are passed on.
CHUNK_BYTES = 4 << 20
#: Bits of the bitmap for each frequent hash, and the most and fewest bits that it has, as powers of two.
BITS_EACH, MOST_BITS, FEWEST_BITS = 64, 29, 15
#: Hashes of words and pairs are cut to so many bits, which the shuffle compresses better.
KEY_BITS = 40
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))


class _Places(NamedTuple):
    """Words of some texts: their places, hashes of (language, word) and of each word with its successor, which may not exist."""

    piece: W.Piece
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    has_next: np.ndarray


def _places(batch: pa.RecordBatch) -> Iterator[_Places]:
    languages = batch["lang_key"].to_numpy().view(np.uint64)
    for piece in W.pieces(batch["text"], CHUNK_BYTES):
        breaks = _BREAKS[piece.data]
        starts, ends, bounds = W.runs(~breaks & (piece.data != 0x20) & (piece.data != 0x09), piece.offsets)
        owner = piece.first + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        words = W.mix(W.hash_runs(piece.data, starts, ends) ^ languages[owner])
        breaks_before = np.searchsorted(np.flatnonzero(breaks), starts)
        has_next = np.zeros(len(words), bool)
        has_next[:-1] = (breaks_before[1:] == breaks_before[:-1]) & (owner[1:] == owner[:-1])
        yield _Places(piece, starts, ends, owner, words, W.mix(words * np.uint64(3) + np.roll(words, -1)), has_next)


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - KEY_BITS)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of single words and of pairs, with their counts in a chunk of text."""
    for batch in batches:
        for at in _places(batch):
            keys, counts = np.unique(_short(np.concatenate((at.words, at.pairs[at.has_next]))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])


def _bitmap(frequent: DataFrame) -> Broadcast:
    """A bitmap in which the leading bits of every frequent key are set, sent to all tasks."""
    wanted = max(frequent.count() * BITS_EACH, 1)
    bits = min(max((wanted - 1).bit_length(), FEWEST_BITS), MOST_BITS)
    place = F.shiftright("key", KEY_BITS - bits)
    blocks = frequent.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << bits) // 8 + 4096 * 2, np.uint8)
    for row in blocks.toLocalIterator():
        # A place's bucket starts at 1 for the places 1 to 32768; place 0 has the bucket before.
        out[row.block * 4096 : (row.block + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return frequent.sparkSession.sparkContext.broadcast((bits, out))


def _is_set(hashes: np.ndarray, bits: int, bitmap: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    # The same bucket and position as Spark's bitmap functions give.
    bucket = np.where(place > 0, 1 + (place - 1) // 32768, 0)
    position = np.where(place > 0, (place - 1) % 32768, 0)
    return (bitmap[bucket * 4096 + position // 8] >> (position % 8).astype(np.uint8)) & 1 == 1


def _count_windows(frequent: Broadcast, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in _places(batch):
                follows = at.has_next & _is_set(at.pairs, *frequent.value)
                inside = _is_set(at.words, *frequent.value)
                # A place without a frequent word still counts for its language, as a window of padding alone.
                length = inside.astype(np.int64)
                keys = np.where(inside, at.words, batch["lang_key"].to_numpy().view(np.uint64)[at.owner])
                for step in range(1, longest):
                    inside = inside & np.append(follows[step - 1 :], np.zeros(step - 1, bool))[: len(inside)]
                    here = np.flatnonzero(inside)
                    length[here] += 1
                    keys[here] = W.mix(keys[here] * np.uint64(3) + at.words[here + step])
                _, first, counts = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(at.owner[first])), *_window_words(at, first, length[first], longest), pa.array(counts)],
                    ["lang", *_columns(longest), "count"])
    return run


def _columns(longest: int) -> list[str]:
    return [f"w{k}" for k in range(1, longest + 1)]


def _window_words(at: _Places, first: np.ndarray, length: np.ndarray, longest: int) -> list[pa.Array]:
    """The text of each window's words, one array for each of its columns."""
    places = first[:, None] + np.arange(longest)
    used = np.arange(longest) < length[:, None]
    _, example, code = np.unique(at.words[places[used]], return_index=True, return_inverse=True)
    example = places[used][example]
    data = W.LOWER[at.piece.data]
    texts = pa.array([data[a:b].tobytes().decode() for a, b in zip(at.starts[example], at.ends[example], strict=True)], pa.string())
    codes = np.zeros(used.shape, np.int64)
    codes[used] = code
    return [texts.take(pa.array(codes[:, k], mask=~used[:, k])) for k in range(longest)]


def phrase_counts(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """Occurrences of every phrase of 1 to `longest` words found at least `least` times: lang, length, phrase, count.

    The row of length 0 has all words of the language.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    keys = texts.select("text", "lang_key").mapInArrow(_count_keys, "key long, count long")
    frequent = materialize(keys.groupBy("key").agg(F.sum("count").alias("count")).filter(F.col("count") >= least).select("key"))
    columns = _columns(longest)
    bitmap = _bitmap(frequent)
    windows = texts.mapInArrow(_count_windows(bitmap, longest), f"lang string, {', '.join(f'{c} string' for c in columns)}, count long")
    windows = materialize(windows.groupBy("lang", *columns).agg(F.sum("count").alias("count")))
    bitmap.unpersist()

    sums = windows.rollup("lang", *columns).agg(F.sum("count").alias("count"), F.grouping_id().alias("level"))
    # Of the rows that group by the first k words, those whose k-th word is padding are no phrases.
    last_word = F.lit(False)
    for k in range(longest + 1):
        own = F.col(columns[k - 1]).isNotNull() & (F.col("count") >= least) if k else F.lit(True)
        last_word = last_word | ((F.col("level") == (1 << (longest - k)) - 1) & own)
    length = sum(F.col(c).isNotNull().cast("int") for c in columns)
    return sums.filter(last_word).select("lang", length.alias("length"), F.concat_ws(" ", *columns).alias("phrase"), "count")


def rank_phrases(counts: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language, from the table that `phrase_counts` gives."""
    totals = counts.filter("length = 0").select("lang", F.col("count").alias("n"))
    phrases = counts.filter("length > 0").select("lang", "length", "phrase", F.col("count").alias("a"))
    candidates = phrases.filter("length > 1").withColumn("words", F.split("phrase", " "))

    def part(first: int | Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    # A phrase that is never seen outside a longer one is never seen outside one that is longer by a word.
    one_less = F.col("length") - 1
    inner = candidates.filter("length > 2").select("lang", "a", F.explode(F.array(part(1, one_less), part(2, one_less))).alias("phrase"))
    free = candidates.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), one_less)))
    cuts = cuts.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.col("length") - F.col("k"))})
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    cuts = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
    exact = {name: f"cast({name} as decimal(19, 0))" for name in ("a", "n", "l", "r")}
    score = F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**exact))
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(worst).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language in `docs` (text, lang; other columns are ignored) whose words stick together most.

    Words are lower-cased (A-Z) and lie between spaces and tabs; no phrase runs over `.,;:!?` or a line break. A phrase of 2 to
    `longest` words with a >= `least` occurrences is cut in two where floor(1000 * a * n / (l * r)) is lowest, l and r being
    the occurrences of both parts and n those of all words; ties go to the first cut. Phrases that occur only inside one longer
    phrase are left out. Returns lang, rank (from 1), phrase, a, l, r, n, score; ties by a, then by the phrase's bytes.
    Null texts have no words; documents without a language share `und`. Repeated rows count as often as they occur.
    """
    return rank_phrases(materialize(phrase_counts(docs, least, longest)), top)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of up to five words that stick together, for each language of the documents table."""
    return collocations(read_table(spark, folder, "documents"))
