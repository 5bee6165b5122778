"""Toxicity from a weighted lexicon, matched by Aho-Corasick in folded text.

Folding lower-cases, turns look-alike letters and digits that stand for letters into the letters they imitate, and
makes punctuation a space. The lexicon holds word beginnings with weights learned from labelled documents: how much
more often a beginning is met in toxic documents than in others. Each wording (a word with both its neighbours) counts
once, so a text that was copied many times does not make its ordinary words look toxic. Exception phrases are longer
entries of weight 0; as the longest match wins, they hide the entry inside them.

Two figures of a document, its summed weight and that weight by length, give a probability through a logistic
curve fitted on the same labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.session import materialize
from lowrank.sources.tables import read_table

#: Labelled documents that the lexicon and the curve are fitted on, at most; a seeded choice.
TRAINING_DOCS = 20_000
#: Entries: word beginnings of so many letters, met in so many wordings, with at least this log-odds weight.
STEM_LETTERS = range(3, 13)
MIN_WORDINGS, MIN_WEIGHT, MAX_ENTRIES = 10, 2.5, 20_000
THRESHOLD = 0.3
#: Phrases in which an entry is harmless.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "idiot proof", "pond scum", "sore loser")

#: Letters of other scripts that look like Latin ones, and digits and signs used for letters.
_ALIKE = str.maketrans("аеорсухіјѕԁɡԛԝαορυνικτ013457@", "aeopcyxijsdgqwaopuviktoieasta")
_FOLD = _ALIKE | {ord(c): " " for c in "\t\n\v\f\r!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„’¿¡"}


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


def _wordings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = set()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = ["", *fold(text or "").split(), ""]
            found.update((word, hash_pair(before, after), toxic) for before, word, after in zip(words, words[1:], words[2:], strict=False))
        word, place, toxic = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(word, pa.string()), pa.array(place, pa.string()), pa.array(toxic, pa.int32())], ["word", "place", "toxic"])


def hash_pair(before: str, after: str) -> str:
    return f"{before[:12]} {after[:12]}"


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of word beginnings from rows of text and toxic (0 or 1)."""
    words = labelled.mapInArrow(_wordings, "word string, place string, toxic int").distinct()
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    stems = F.explode(F.array(*[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LETTERS]))
    words = materialize(words)
    counts = words.select(stems.alias("stem"), "toxic", "clean").filter("stem is not null").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    all_toxic, all_clean = words.agg(F.sum("toxic"), F.sum("clean")).first()
    weight = F.log((F.col("toxic") + 0.5) / ((all_toxic or 0) + 1)) - F.log((F.col("clean") + 0.5) / ((all_clean or 0) + 1))
    entries = counts.filter(F.col("toxic") >= MIN_WORDINGS).withColumn("weight", weight).filter(F.col("weight") >= MIN_WEIGHT)
    # A beginning that nearly always goes on in one way says no more than the longer one.
    longer = entries.groupBy(F.expr("left(stem, length(stem) - 1)").alias("stem")).agg(F.max("toxic").alias("longest"))
    entries = entries.join(longer, "stem", "left").filter("longest is null or longest < 0.95 * toxic")
    return {r.stem: r.weight for r in entries.orderBy(F.desc("weight"), "stem").limit(MAX_ENTRIES).collect()}


def _automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in {**lexicon, **dict.fromkeys(EXCEPTIONS, 0.0)}.items():
        found.add_word(f" {entry}", weight)
    found.make_automaton()
    return found


def _figures(text: str, lexicon: ahocorasick.Automaton) -> tuple[float, float]:
    """Summed weight of the entries in a text, and that weight for each 100 words or so."""
    folded = f" {fold(text)}"
    total = sum(weight for _, weight in lexicon.iter_long(folded))
    return math.log1p(total), math.log1p(600 * total / (len(folded) + 50))


def fit_curve(figures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge by Newton's method."""
    x = np.column_stack((np.ones(len(figures)), figures))
    curve = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * curve
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(curve)), slope)
    return curve


def score(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score `docs` (doc_id, text) after learning from `labels` (doc_id, toxic) of documents that are not held out.

    One row per input row: doc_id, held_out, score (0 to 1) and predicted. A null or empty text has no entries
    and gets the score of a clean one. Without labels nothing is known and every score is 0.5.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    known = labels.filter(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS))
    labelled = materialize(docs.join(chosen, "doc_id").select("text", "toxic"))
    lexicon = spark.sparkContext.broadcast(learn_lexicon(labelled))

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon.value)
        for batch in batches:
            found = [_figures(text or "", automaton) for text in batch["text"].to_pylist()]
            columns = np.array(found, dtype=float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.T)], [batch.schema.names[0], "total", "dense"])

    rows = np.array(labelled.select("toxic", "text").mapInArrow(figures, "toxic int, total double, dense double").collect(), float)
    curve = fit_curve(rows[:, 1:], rows[:, 0]) if len(rows) else np.zeros(3)
    line = F.lit(float(curve[0])) + float(curve[1]) * F.col("total") + float(curve[2]) * F.col("dense")
    scored = docs.mapInArrow(figures, "doc_id long, total double, dense double").withColumn("score", 1 / (1 + F.exp(-line)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return score(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), held_out)
