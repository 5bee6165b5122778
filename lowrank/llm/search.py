"""Ranked lexical search with hashed max-sketches.

A term's impact on a document grows with its occurrences and falls with the document's length. Every document's impacts are
folded into a short vector: a term's hash names its coordinate, which keeps the largest impact that falls on it. A query's
weights times those coordinates can be too high but never too low, so one matrix product bounds many documents for all
queries. Documents are then scored exactly in descending order of their bounds, until no bound reaches the score in the last
place that a query has to give.

Queries go through in blocks of bounded size. Each task keeps the best documents that it has seen for each query, and these few
rows are ranked over all tasks. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowrank.llm import words as W
from lowrank.session import materialize
from lowrank.sources.tables import read_table

#: Coordinates of a sketch.
COORDINATES = 1024
#: Text whose sketches are held together.
CHUNK_BYTES = 1 << 20
#: Text of the queries that go through together, on average.
QUERY_BLOCK_BYTES = 1 << 20
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_NO_ID = np.iinfo(np.int64).max


class Terms(NamedTuple):
    """Distinct terms of some texts in order of (text, term), how often each occurs, and each text's number of all terms."""

    owner: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


class Queries(NamedTuple):
    """Some queries: all their distinct terms in order, and for each query in turn the places of its terms and how often it has them."""

    terms: np.ndarray
    places: np.ndarray
    times: np.ndarray
    bounds: np.ndarray


def _terms(piece: W.Piece) -> Terms:
    starts, ends, bounds = W.runs(_IN_TERM[piece.data], piece.offsets)
    terms = W.hash_runs(piece.data, starts, ends)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        terms[first:last].sort()
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    new = np.flatnonzero(new)
    return Terms(owner[new], terms[new], np.diff(np.append(new, len(terms))), np.diff(bounds))


def _queries(texts: list[str]) -> Queries:
    own = _terms(next(W.pieces(pa.array(texts, pa.string()), 1 << 62)))
    terms, places = np.unique(own.terms, return_inverse=True)
    return Queries(terms, places, own.times, np.searchsorted(own.owner, np.arange(len(texts) + 1)))


def _known(found: Terms, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the texts' terms are among `terms`, and their places there."""
    place = np.minimum(np.searchsorted(terms, found.terms), len(terms) - 1)
    at = np.flatnonzero(terms[place] == found.terms)
    return at, place[at]


def _count(queries: Broadcast) -> Callable:
    """Documents that hold each query term; in two more rows, documents with terms (-1) and all their terms (-2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = queries.value.terms
        holding, full, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for piece in W.pieces(batch["text"], CHUNK_BYTES):
                found = _terms(piece)
                holding += np.bincount(_known(found, terms)[1], minlength=len(terms))
                full += int(np.count_nonzero(found.lengths))
                total += int(found.lengths.sum())
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *range(len(terms))]), pa.array([full, total, *holding.tolist()])], ["place", "count"])
    return run


class _Best:
    """The best documents so far for each query, as rows in order of query, falling score and id."""

    def __init__(self, queries: int, top: int) -> None:
        self.top, self.least = top, np.ones(queries, np.int64)
        self.query = self.score = self.doc = np.empty(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        good = score >= self.least[query]
        query, score, doc = (np.concatenate(x) for x in ((self.query, query[good]), (self.score, score[good]), (self.doc, doc[good])))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.top]
        self.query, self.score, self.doc = query[rank < self.top], score[kept], doc[kept]
        last = rank == self.top - 1
        self.least[query[last]] = score[order[last]]


def _exact(found: Terms, impacts: np.ndarray, queries: Queries, weights: np.ndarray) -> Callable:
    """A function that gives the scores of pairs of a query and a text."""
    at, place = _known(found, queries.terms)
    keys, impacts = found.owner[at] * len(queries.terms) + place, np.append(impacts[at], 0)

    def score(query: np.ndarray, text: np.ndarray) -> np.ndarray:
        size = queries.bounds[query + 1] - queries.bounds[query]
        first = np.cumsum(size) - size
        own = np.arange(size.sum()) + np.repeat(queries.bounds[query] - first, size)
        wanted = np.repeat(text, size) * len(queries.terms) + queries.places[own]
        near = np.searchsorted(keys, wanted)
        near[np.append(keys, -1)[near] != wanted] = len(keys)
        sums = np.concatenate(([0], np.cumsum(weights[queries.places[own]] * queries.times[own] * impacts[near])))
        return sums[first + size] - sums[first]
    return score


def _search(sent: Broadcast, documents: int, all_terms: int, top: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        count = len(queries.bounds) - 1
        lookups = np.zeros((COORDINATES, count))
        coordinate = (queries.terms % np.uint64(COORDINATES)).astype(np.int64)[queries.places]
        np.add.at(lookups, (coordinate, np.repeat(np.arange(count), np.diff(queries.bounds))), weights[queries.places] * queries.times)
        best = _Best(count, top)
        for batch in batches:
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            for piece in W.pieces(batch["text"], CHUNK_BYTES):
                found = _terms(piece)
                length = 25 + 75 * found.lengths * documents // all_terms
                impacts = 1_000_000_000 * found.times // (1000 * found.times + 8 * length[found.owner])
                sketches = np.zeros(len(found.lengths) * COORDINATES)
                np.maximum.at(sketches, found.owner * COORDINATES + (found.terms % np.uint64(COORDINATES)).astype(np.int64), impacts)
                # The last factor keeps a bound from falling below its score by rounding.
                bounds = sketches.reshape(-1, COORDINATES) @ lookups * (1 + 1e-9)

                exact = _exact(found, impacts, queries, weights)
                order = np.argsort(-bounds, axis=0)
                done, step = 0, top
                while done < len(order):
                    text = order[done : done + step]
                    query = np.broadcast_to(np.arange(count), text.shape)
                    open_ = bounds[text, query] >= best.least
                    if not open_.any():
                        break
                    best.add(query[open_], exact(query[open_], text[open_]), ids[piece.first + text[open_]])
                    done, step = done + step, 2 * step
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query), pa.array(best.doc, mask=best.doc == _NO_ID), pa.array(best.score)], ["query", "doc_id", "score"])
    return run


def _ranked(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents for a block of items."""
    spark = docs.sparkSession
    queries = _queries([item.text for item in items]) if items else None
    if not items or not len(queries.terms):
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    sent = spark.sparkContext.broadcast(queries)
    counts = docs.select("text").mapInArrow(_count(sent), "place long, count long").groupBy("place").agg(F.sum("count").alias("count"))
    held = {row.place: row["count"] for row in counts.collect()}
    sent.unpersist()
    documents, all_terms = held.get(-1, 0), max(held.get(-2, 0), 1)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(queries.terms))]

    sent = spark.sparkContext.broadcast((queries, np.array(weights)))
    found = docs.select("doc_id", "text").mapInArrow(_search(sent, documents, all_terms, top), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], "query long, item_id long")
    ranked = materialize(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    sent.unpersist()
    return ranked


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The `top` documents of `docs` (doc_id, text) for each of `items` (item_id, text); other columns are ignored.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased. A rare term weighs more, a
    term in a long document less. Returns item_id, rank (from 1), doc_id and score; equal scores go by doc_id. Documents
    that share no term with an item are not listed for it. Null texts have no terms; null ids come last; rows that repeat are
    documents of their own, while equal items are one.
    """
    items = materialize(items.select("item_id", "text").filter("text is not null").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [_ranked(docs, items.filter(block == number).collect(), top) for number in range(blocks)]
    return reduce(DataFrame.unionByName, parts)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of the whole table for each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
