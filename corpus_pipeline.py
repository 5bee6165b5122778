"""Prepare a training corpus: quality rules, near-duplicates, benchmark items, mixing, shards.

Every stage takes (spark, docs, folder) and returns a table; `run` writes each one as Parquet in the checkpoint
folder and gives what it wrote to the next stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.llm import decontamination, mixing, near_duplicates, quality, sharding
from lowrank.session import materialize
from lowrank.sources.tables import read_table

#: Part of the corpus that the mix takes; no document is read twice.
MIX_SHARE = 0.8
#: Documents at least this similar are copies of each other.
COPY_SIMILARITY = 0.8


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of `docs` that have a kept verdict for their id and text."""
    keys = verdicts.filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    return docs.join(keys, same, "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and not repetitive, without the lines that are their source's boilerplate."""
    return quality.good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies: the smallest id; of equal rows, one."""
    kept = _kept(docs, near_duplicates.near_duplicates(docs, COPY_SIMILARITY))
    return kept.withColumn("_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_key"]).drop("_key")


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn towards the target weights of domains, languages and sources."""
    chosen = mixing.mix(docs, mixing.domain_of_source(), share=MIX_SHARE, epochs=1, out="_copies")
    return chosen.filter("_copies > 0").drop("_copies")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard of near-equal size and their place in it."""
    return sharding.into_shards(docs, keep=docs.columns)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
