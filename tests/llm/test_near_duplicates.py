import random
import re

import corpus_pipeline
import pytest

from lowrank.llm.near_duplicates import document_near_duplicates, groups_for, near_duplicates
from lowrank.sources.tables import read_table


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, (i, x) in enumerate(sets):
        for j, y in sets[:n]:
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets}


def test_groups_equal_all_pairs_comparison(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    got = document_near_duplicates(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_compare(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r)[:4] for r in near_duplicates(docs).collect()] == [(i, 0, i, True) for i, _ in rows]


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, "One two"), (3, "one  TWO"), (7, " \n"), (8, ""), (9, None), (None, "one two"),
            (11, long), (10, long + " end"), (12, "É a b c d e"), (13, "é a b c d e"), (5, "One two")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, node int, set_key string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3, False), (5, 3, False), (3, 3, True), (None, 3, False), (7, 7, True), (8, 8, True),
                          (9, 9, True), (11, 10, False), (10, 10, True), (12, 12, True), (13, 13, True)], key=str)


def test_similarity_sets_the_limit(spark):
    assert (groups_for(0.85), groups_for(0.8)) == (8, 11)
    # Pairs with 100 shingles each: 90 in common are 90 / 110 = 0.818 alike.
    rows = []
    for pair in range(300):
        words = [f"p{pair}w{k}" for k in range(104)]
        rows += [(2 * pair, " ".join(words), "a"), (2 * pair + 1, " ".join([*words[:94], *(f"p{pair}x{k}" for k in range(10))]), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert near_duplicates(docs).filter("kept").count() == 600
    assert near_duplicates(docs, 0.8).filter("kept").count() <= 302
    assert corpus_pipeline.one_of_each(spark, docs, "").count() <= 302


@pytest.mark.parametrize("size", [650, 6000])
def test_copies_inside_a_large_family(spark, size):
    """Texts of one template, too different to be linked, among which some have a copy."""
    rng = random.Random(8)
    template = [f"t{i}" for i in range(300)]

    def changed(words, times, name):
        words = list(words)
        for n, place in enumerate(rng.sample(range(len(words)), times)):
            words[place] = f"{name}x{n}"
        return words

    texts = [changed(template, 4, f"a{i}") for i in range(size)]
    copies = {size + i: i for i in range(0, 300)}
    texts += [changed(texts[i], 3, f"b{i}") for i in copies.values()]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert sum(got[a] == got[b] for a, b in copies.items()) == len(copies)


def test_copies_made_of_common_passages(spark):
    """Texts put together from the same twelve passages: no shingle tells a text and its shortened copy from the others."""
    rng = random.Random(3)
    passages = [[f"p{i}w{k}" for k in range(25)] for i in range(12)]
    texts = [sum(rng.sample(passages, 10), []) for _ in range(4000)]
    texts += [words[:216] for words in texts[:1000]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert [i for i in range(1000) if got[i] != got[4000 + i]] == []


def test_one_text_stays_of_each_made_of_common_passages(spark):
    """The same at the corpus pipeline's limit: a shortened copy has the larger id and goes."""
    rng = random.Random(4)
    passages = [[f"p{i}w{k}" for k in range(25)] for i in range(12)]
    texts = [sum(rng.sample(passages, 10), []) for _ in range(4000)]
    texts += [words[:205] for words in texts[:1000]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert corpus_pipeline.one_of_each(spark, docs, "").filter("doc_id >= 4000").count() == 0
