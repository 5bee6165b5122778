import hashlib

import pytest

from lowrank.llm.repeats import COVER, MATCH, PERIOD, digests, document_repeats, without_repeats
from lowrank.sources.tables import read_table


def brute_force(rows):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - MATCH + 1):
            s = t[k : k + MATCH]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - MATCH + 1):
            if first[t[k : k + MATCH]] < i:
                gone[k : k + MATCH] = b"\1" * MATCH
        rest = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return sorted(out)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_comparison_of_all_strings(spark, sf0001):
    rows = [tuple(r) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_repeats(spark, sf0001).collect())) == brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "x" * 49)]])
def test_nothing_to_remove(spark, rows):
    got = digests(without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_odd_rows(spark):
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(40))
    rows = [(4, "é" + passage), (2, passage[:50]), (2, passage), (9, passage + "x" * 200), (9, passage), (1, "x" * 51), (9, passage)]
    got = digests(without_repeats(spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, id int"))).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)
    assert [r.n_removed for r in digests(without_repeats(spark.createDataFrame([(None, passage), (7, passage)], "doc_id long, text string")))
            .orderBy("doc_id").collect()] == [len(passage), 0]


def test_text_and_removed_runs_are_returned(spark):
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(40))
    docs = spark.createDataFrame([(1, passage), (2, "é new " + passage + " end"), (3, passage), (4, None)], "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept).decode(), [tuple(x) for x in r.removed]) for r in without_repeats(docs).collect()}
    assert got == {1: (passage, []), 2: ("é new  end", [(7, 7 + len(passage))]), 3: ("", [(0, len(passage))]), 4: ("", [])}
