"""Phrases against a plain count of all word runs."""

import re
from collections import Counter

from lowrank.llm.collocations import collocations, rank_phrases
from lowrank.sources.tables import read_table


def plain(rows, least, longest, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for i in range(len(words)) for k in range(1, longest + 1) if i + k <= len(words))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i : i + k]): 0 for p in found for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)}
    for p, a in found.items():
        for k in range(2, len(p) - 1):
            for i in range(1, len(p) - k + 1):
                part = (p[0], *p[i : i + k])
                inner[part] = max(inner[part], a)
    out = {}
    for p, a in found.items():
        if inner.get(p, 0) >= a:
            continue
        cuts = [(counts[p[: k + 1]], counts[p[0], *p[k + 1 :]]) for k in range(1, len(p) - 1)]
        scored = [(1000 * a * totals[p[0]] // (left * right), k, left, right) for k, (left, right) in enumerate(cuts)]
        score, _, left, right = min(scored)
        out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for lang, all_ in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(all_)[:top], 1))


def compare(docs, **options):
    got = sorted(map(tuple, collocations(docs, **options).collect()))
    assert got == plain([(r.text, r.lang) for r in docs.collect()], **options)
    return got


def test_equal_to_a_plain_count(spark, sf001, odd):
    assert compare(read_table(spark, sf001, "documents"), least=100, longest=5, top=2000)
    assert compare(read_table(spark, odd, "documents"), least=20, longest=5, top=300)
    assert compare(read_table(spark, odd, "documents"), least=3, longest=3, top=50)


def test_odd_rows(spark):
    rows = [("New York is, NEW york was", "en")] * 3 + [("new\tyork", None), (None, "en"), ("", None), (" . ,", "de"), ("é É é É\x0bé É", "fr")] * 2
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "text string, lang string, count int, w1 string")
    got = compare(docs, least=2, longest=5, top=10)
    assert ("en", "new york is") in {(r[0], r[2]) for r in got}
    assert collocations(docs.limit(0), least=2).collect() == []


def test_products_beyond_64_bits(spark):
    a, left, right, n = 10**9 + 7, 10**10 + 19, 3 * 10**10 + 1, 10**13 + 37
    rows = [("en", 0, "", n), ("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", a)]
    counts = spark.createDataFrame(rows, "lang string, length int, phrase string, count long")
    assert [tuple(r) for r in rank_phrases(counts, 5).collect()] == [("en", 1, "x y", a, left, right, n, 1000 * a * n // (left * right))]
