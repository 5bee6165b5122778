"""Language of a text by unigram pieces, summed over all segmentations.

The pieces of a public tokenizer vocabulary get a probability for each language. A word's probability is the sum
over all ways to cut it into pieces, found by the forward algorithm; a text's is the product over its words,
and the language with the largest one is predicted. Piece probabilities are learned by expectation-maximisation
from the words of a bounded sample of labelled documents.

Words are scored once each: a task keeps the scores of recent words in a table of fixed size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.llm import words as W
from lowrank.session import materialize
from lowrank.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
#: Labelled documents to learn from, at most; a seeded choice.
TRAINING_DOCS = 2_000
#: Words that a round of learning has in memory at a time.
LEARN_WORDS = 20_000
ROUNDS = 4
UNKNOWN = "und"
#: Longer words are scored in parts of so many bytes, which keeps the products within range.
PART_BYTES, PIECE_BYTES = 48, 16
_RECENT = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Hashes of the pieces in ascending order; all 256 single bytes are among them."""

    hashes: np.ndarray
    seen: np.ndarray


class Segments(NamedTuple):
    """Pieces found in some words: first and last place (each word has one more place than bytes) and piece,
    with the end of every group of equal length from the word's start."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def _extend(hashes: np.ndarray, data: np.ndarray) -> np.ndarray:
    out = (hashes ^ (data.astype(np.uint64) + np.uint64(1))) * _FACTOR
    return out ^ (out >> np.uint64(31))


def load_pieces(path: str) -> Pieces:
    """The vocabulary of a SentencePiece model; a word's first piece begins with a space."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    texts = {t for t in texts if len(t) <= PIECE_BYTES} | {bytes([i]) for i in range(256)}
    hashes = []
    for text in texts:
        value = np.zeros(1, np.uint64)
        for byte in text:
            value = _extend(value, np.array([byte]))
        hashes.append(value[0])
    hashes = np.unique(np.array(hashes, np.uint64))
    seen = np.zeros(1 << 20, dtype=bool)
    seen[hashes >> np.uint64(44)] = True
    return Pieces(hashes, seen)


def segments(words: list[bytes], pieces: Pieces) -> Segments:
    """Every piece at every place of the words."""
    lengths = np.array([len(w) + 1 for w in words])
    firsts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    ends = np.repeat(firsts + lengths - 1, lengths)
    start, hashes = np.arange(len(data)), np.zeros(len(data), np.uint64)
    found = []
    for length in range(1, PIECE_BYTES + 1):
        inside = start + length <= ends[start]
        start, hashes = start[inside], hashes[inside]
        if not len(start):
            break
        hashes = _extend(hashes, data[start + length - 1])
        maybe = np.flatnonzero(pieces.seen[hashes >> np.uint64(44)])
        piece = np.minimum(np.searchsorted(pieces.hashes, hashes[maybe]), len(pieces.hashes) - 1)
        same = pieces.hashes[piece] == hashes[maybe]
        found.append((start[maybe[same]], np.full(int(same.sum()), length), piece[same]))
    start, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    end = start + length
    step = end - np.repeat(firsts, lengths)[start]
    order = np.lexsort((end, step))
    return Segments(start[order], end[order], piece[order], np.searchsorted(step[order], np.arange(1, lengths.max() + 1)),
                    firsts, firsts + lengths - 1)


def forward(found: Segments, chances: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations up to each place, for each language (column)."""
    out = np.zeros((int(found.lasts[-1]) + 1, chances.shape[1]))
    out[found.firsts] = 1
    for a, b in zip(found.steps[:-1], found.steps[1:], strict=True):
        end = found.end[a:b]
        if a < b:
            new = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
            out[end[new]] = np.add.reduceat(out[found.start[a:b]] * chances[found.piece[a:b]], new)
    return out


def _backward(found: Segments, chances: np.ndarray) -> np.ndarray:
    out = np.zeros((int(found.lasts[-1]) + 1, chances.shape[1]))
    out[found.lasts] = 1
    for a, b in reversed(list(zip(found.steps[:-1], found.steps[1:], strict=True))):
        np.add.at(out, found.start[a:b], out[found.end[a:b]] * chances[found.piece[a:b]])
    return out


def learn(words: list[bytes], counts: np.ndarray, pieces: Pieces, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities (pieces, languages) from word counts (words, languages)."""
    chances = np.full((len(pieces.hashes), counts.shape[1]), 1 / len(pieces.hashes))
    for _ in range(rounds):
        sums = np.full(chances.shape, 0.05)
        for at in range(0, len(words), LEARN_WORDS):
            found = segments(words[at : at + LEARN_WORDS], pieces)
            ahead, behind = forward(found, chances), _backward(found, chances)
            share = counts[at : at + LEARN_WORDS] / np.maximum(ahead[found.lasts], 1e-300)
            owner = np.searchsorted(found.firsts, found.start, "right") - 1
            used = ahead[found.start] * chances[found.piece] * behind[found.end] * share[owner]
            sums += np.stack([np.bincount(found.piece, u, len(pieces.hashes)) for u in used.T], axis=1)
        chances = sums / sums.sum(axis=0)
    return chances


def _parts(word: bytes) -> list[bytes]:
    word = b" " + word
    return [word[i : i + PART_BYTES] for i in range(0, len(word), PART_BYTES)]


def word_scores(words: list[bytes], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Natural-log probability of each word in each language."""
    parts = [_parts(w) for w in words]
    found = segments([p for ps in parts for p in ps], pieces)
    logs = np.log(np.maximum(forward(found, chances)[found.lasts], 1e-300))
    return np.add.reduceat(logs, np.cumsum([0, *map(len, parts[:-1])]))


def _sampled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, bytes], int] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            for word in (text or "").encode().split():
                for part in _parts(word):
                    counts[lang, part] = counts.get((lang, part), 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.binary()),
             pa.array(list(counts.values()), pa.int64())], ["lang", "part", "n"])


def predict(docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Predict the language of `docs` (doc_id, text, lang), learning from rows with a language that are not held out.

    One row per input row: doc_id, held_out, lang_pred and score, the posterior probability of the predicted
    language with equal priors. A text that is null or has no letters is `und` with score 0, and so is every text
    if no row has a language.
    """
    spark, pieces = docs.sparkSession, load_pieces(vocabulary)
    text = F.lower("text").alias("text")
    known = docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    ids = materialize(known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS).distinct())
    rows = known.join(ids, "doc_id").select(text, "lang").mapInArrow(_sampled_counts, "lang string, part binary, n long")
    rows = rows.groupBy("lang", "part").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(rows["lang"].to_pylist()))
    if langs:
        part = rows["part"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(part.dictionary), len(langs)))
        np.add.at(counts, (part.indices.to_numpy(), np.searchsorted(langs, rows["lang"].to_pylist())), rows["n"].to_numpy())
        chances = learn(part.dictionary.to_pylist(), counts, pieces)
    else:
        chances = np.ones((len(pieces.hashes), 1))
    model = spark.sparkContext.broadcast((pieces, chances))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, chances = model.value
        count = chances.shape[1]
        keys, known = np.zeros(_RECENT, np.uint64), np.zeros((_RECENT, count), np.float32)
        for batch in batches:
            sums = []
            for piece in W.pieces(batch["text"]):
                words = W.words_of(piece)
                slots = (words.hashes & np.uint64(_RECENT - 1)).astype(np.int64)
                each = known[slots]
                new = np.flatnonzero(keys[slots] != words.hashes)
                if len(new):
                    _, first, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
                    at = new[first]
                    raw = piece.data.tobytes()
                    got = word_scores([raw[a:b] for a, b in zip(words.starts[at], words.ends[at], strict=True)], pieces, chances)
                    each[new] = got[which]
                    keys[slots[at]], known[slots[at]] = words.hashes[at], got
                running = np.concatenate((np.zeros((1, count)), np.cumsum(each, axis=0, dtype=np.float64)))
                sums.append(running[words.bounds[1:]] - running[words.bounds[:-1]])
            logs = np.concatenate(sums) if sums else np.zeros((0, count))
            best = logs.argmax(axis=1)
            score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(langs or [UNKNOWN], dtype=object)[best], pa.string()), pa.array(score), batch["letters"]],
                ["doc_id", "lang_pred", "score", "letters"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(langs))
    out = docs.select("doc_id", text, letters.alias("letters")).mapInArrow(
        scores, "doc_id long, lang_pred string, score double, letters boolean")
    return out.select("doc_id", held_out.alias("held_out"), F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                      F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning.

    `tokenizers` is the folder of the vocabulary file, by default the one that TOKENIZER_DIR names.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return predict(read_table(spark, folder, "documents"), held_out, path)
