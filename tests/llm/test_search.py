"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

from lowrank.llm import search
from lowrank.sources.tables import read_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    full = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * full // max(total, 1)
            weight = ((math.floor(1000 * math.log((2 * full + 2) / (2 * holding[t] + 1))), c[t]) for t in terms(text) if t in c)
            score = sum(w * (10**9 * tf // (1000 * tf + 8 * m)) for w, tf in weight)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def compare(docs, items, top=10):
    got = sorted(map(tuple, search.search(docs, items, top).collect()))
    assert got == plain([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], top)
    return got


def test_equal_to_scoring_everything(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = read_table(spark, folder, "documents").dropDuplicates(["doc_id"]).filter("doc_id is not null")
        items = read_table(spark, folder, "benchmark").dropDuplicates(["item_id"]).filter("item_id is not null")
        assert compare(docs.repartition(3), items)


def test_odd_rows_and_blocks(spark, monkeypatch):
    texts = ["red Fox", "red fox", "RED red, fox é", None, "", "...", "é", "fox " * 50_000, "Éa é", "x1 red"]
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int, query int")
    items = spark.createDataFrame([(1, "red fox"), (2, "É é é"), (3, None), (4, "?"), (5, "absent"), (6, "fox fox X1")], "item_id long, text string")
    whole = compare(docs, items, top=3)
    monkeypatch.setattr(search, "QUERY_BLOCK_BYTES", 8)
    assert compare(docs, items, top=3) == whole
    assert search.search(docs.limit(0), items).collect() == search.search(docs, items.limit(0)).collect() == []


def test_null_ids_come_last(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (4, "a b"), (6, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in search.search(docs, items).orderBy("rank").collect()] == [(1, 4), (2, 5), (3, None)]
