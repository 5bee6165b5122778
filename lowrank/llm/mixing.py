"""Mix documents to target weights over a tree of domains, languages and sources.

A token budget flows from the root to the leaves. At each node the children share it by weight; a child
that cannot use its share (all its leaves repeated `epochs` times) passes the rest to its siblings, and only
what a whole subtree cannot use goes to the siblings of its parent. Shares are computed for all families at
once with windows over the small table of nodes.

A leaf reads its documents in epochs, each in its own seeded order: whole epochs first, then the prefix of
the next that still fits the budget. A prefix ends at a hash value, so the large table is read in place and
never sorted; only the slice of a leaf in which its prefix ends is looked at row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowrank.session import materialize
from lowrank.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
#: Weights of nodes by path; a node that is not listed weighs 1 among its siblings.
WEIGHTS = {"crawl": 0.4, "curated": 0.6, "crawl/en": 3.0, "curated/en": 3.0}
#: Sources of the crawl domain; all others are curated.
CRAWLED = ("src0",)
EPOCHS = 4
SEED = 17
_WORDS = r"[^\x20\x09-\x0D]+"


def domain_of_source(crawled: Sequence[str] = CRAWLED) -> Column:
    return F.when(F.col("source").isin(*crawled), "crawl").otherwise("curated")


def _path(levels: Sequence[str]) -> Column:
    return F.concat_ws("/", *levels)


def _shares(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float) -> DataFrame:
    """Split the budget down the tree. `leaves` has the level columns and `most`, the tokens a leaf can give."""
    given = leaves.agg(F.least(F.sum("most"), F.lit(float(budget))).alias("budget")).withColumn("_all", F.lit(1))
    known = F.create_map(*[F.lit(x) for pair in {"": 1.0, **weights}.items() for x in pair])
    for depth in range(1, len(levels) + 1):
        own, parent = list(levels[:depth]), ["_all", *levels[: depth - 1]]
        nodes = leaves.groupBy(*own).agg(F.sum("most").alias("most")).withColumn("_all", F.lit(1)).join(given, parent)
        nodes = nodes.withColumn("weight", F.coalesce(known[_path(own)], F.lit(1.0))).filter("weight > 0")
        # The fill level is the largest that any order of full children gives: what is left over the weights left.
        family = Window.partitionBy(*parent)
        order = family.orderBy(F.col("most") / F.col("weight"), *own)
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", left / open_weight).withColumn("level", F.max("level").over(family))
        given = nodes.select("_all", *own, F.least("most", F.col("weight") * F.col("level")).alias("budget"))
    return given.drop("_all")


def mix(docs: DataFrame, domain: Column, share: float = 1.0, epochs: int = EPOCHS,
        weights: Mapping[str, float] = WEIGHTS, seed: int = SEED, out: str = "copies") -> DataFrame:
    """Add `out` to `docs` (doc_id, text, lang, source): how often the mix reads each document.

    The budget is `share` of all tokens (words). A null language or source is a node named `unknown`. Nodes of
    weight 0 give nothing. Documents without words have no tokens: they follow whole epochs and prefixes
    like any other. Equal ids in one leaf stand or fall together. All columns of `docs` stay, except one named `out`, which is replaced.
    """
    paths = {"_domain": F.coalesce(domain, F.lit("unknown")), "_lang": F.coalesce("lang", F.lit("unknown")),
             "_source": F.coalesce("source", F.lit("unknown"))}
    levels = list(paths)
    tokens = F.coalesce(F.regexp_count("text", F.lit(_WORDS)), F.lit(0)).cast("long")
    slim = materialize(docs.select("doc_id", *[c.alias(n) for n, c in paths.items()], tokens.alias("tokens")))
    leaves = materialize(slim.groupBy(*levels).agg(F.sum("tokens").alias("supply")))
    total = leaves.agg(F.sum("supply")).first()[0] or 0
    budgets = _shares(leaves.withColumn("most", F.col("supply") * float(epochs)), levels, weights, total * share)
    plan = materialize(leaves.join(budgets, levels).select(
        *levels, F.coalesce(F.floor(F.col("budget") / F.nullif("supply", F.lit(0))), F.lit(0)).alias("whole"),
        (F.coalesce(F.pmod("budget", F.nullif("supply", F.lit(0))), F.lit(0))).alias("rest")))

    place = F.xxhash64("doc_id", F.lit(seed), "whole")
    placed = slim.join(plan, levels).withColumn("_place", place).withColumn("slice", F.shiftright("_place", 54))
    slices = placed.groupBy(*levels, "slice", "rest").agg(F.sum("tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("slice"))
    ends = slices.withColumn("before", running - F.col("tokens")).filter("before <= rest and before + tokens > rest")
    last = placed.join(ends.select(*levels, "slice", "before"), [*levels, "slice"])
    running = F.sum("tokens").over(Window.partitionBy(*levels, "slice").orderBy("_place")
                                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    over = last.withColumn("reached", F.col("before") + running).filter("reached > rest")
    cuts = over.groupBy(*levels).agg(F.min("_place").alias("cut"))
    plan = materialize(plan.join(cuts, levels, "left"))

    # A prefix takes the places before its cut. Without a cut the next epoch is not begun.
    taken = F.when(place < F.col("cut"), 1).otherwise(0)
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != out]).alias("_row")
    rows = docs.select(own, "doc_id", *[c.alias(n) for n, c in paths.items()]).join(plan, levels, "left")
    return rows.select("_row.*", F.coalesce(F.col("whole") + taken, F.lit(0)).cast("int").alias(out))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix reads each document of the whole table, up to EPOCHS times."""
    docs = read_table(spark, folder, "documents")
    return mix(docs, domain_of_source()).select("doc_id", domain_of_source().alias("domain"), "lang", "source", "copies")
