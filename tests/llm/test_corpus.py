import re
from collections import Counter

import corpus_pipeline
from lowrank.llm import decontamination, mixing, quality, sharding
from lowrank.sources.tables import read_table
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark, odd):
    texts = sorted(measures(r.text or "") for r in read_table(spark, odd, "documents").collect())
    got = quality.document_quality(spark, odd).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, got.collect())) == texts


def test_boilerplate_lines_of_a_host(spark):
    own = [(i, f"Accept all cookies of this site to read on and on\n{' '.join(f'w{i}x{k}' for k in range(60))}", "a") for i in range(30)]
    notice = [(99, "accept ALL cookies of this  site to read on and on", "a"), (98, "accept all cookies of this site to read on and on", "b")]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(own + notice, "doc_id long, text string, source string")).collect()}
    assert [i for i, r in got.items() if not r.kept] == [99]
    assert got[0].n_boilerplate_words == 11
    assert (got[0].text, got[99].text, got[98].text) == (own[0][1].split("\n")[1], "", notice[1][1])


def test_good_documents_lose_their_boilerplate(spark):
    notice = "Accept all cookies of this site to read on and on"
    own = [(i, " ".join(f"é{i}x{k}" for k in range(60))) for i in range(30)]
    rows = [(i, f"{text}\n{notice}\n\nlast {i}", "a", i) for i, text in own] + [(50, None, "a", 50), (51, notice, None, 51)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    for out in (quality.good_documents(docs), corpus_pipeline.good_quality(spark, docs, "")):
        assert out.columns == docs.columns
        assert sorted(map(tuple, out.collect()), key=str) == sorted(
            [*((i, f"{text}\n\nlast {i}", "a", i) for i, text in own), (51, notice, None, 51)], key=str)


def test_shards_are_even_and_whole(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = read_table(spark, folder, "documents")
        got = sharding.document_shards(spark, folder).collect()
        assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
        sizes, slots = Counter(), {}
        for r in got:
            sizes[r.shard] += r.size
            slots.setdefault(r.shard, []).append(r.slot)
        assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_shards_of_equal_texts_and_none(spark):
    same = spark.createDataFrame([(i, "same text") for i in range(2400)], "doc_id long, text string")
    assert {r["count"] for r in sharding.into_shards(same).groupBy("shard").count().collect()} <= set(range(90, 111))
    assert sharding.into_shards(same.limit(0)).count() == 0


def mix_totals(spark, rows, **options):
    docs = spark.createDataFrame([(n, "w " * words, lang, source) for n, (words, lang, source) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(docs, mixing.domain_of_source(("web",)), weights={}, **options)
    tokens = F.sum(F.col("copies") * F.regexp_count("text", F.lit(r"\S+"))).alias("t")
    return {(r.source, r.lang): r.t for r in mixed.groupBy("source", "lang").agg(tokens).collect()}


def test_shortage_goes_to_siblings_first(spark):
    rows = [(10, "en", "web")] * 100 + [(10, "de", "web")] * 10 + [(10, "en", "book")] * 400 + [(10, None, "book")] * 90
    got = mix_totals(spark, rows, share=0.25, epochs=1)
    # 1500 tokens: 750 for each domain. German has only 100 of its 375, English on the web takes the rest.
    assert got == {("web", "en"): 650, ("web", "de"): 100, ("book", "en"): 370, ("book", None): 370}


def test_epochs_and_empty_mix(spark):
    assert mix_totals(spark, [(10, "en", "web")] * 10 + [(10, "en", "book")] * 90, epochs=3) == {("web", "en"): 300, ("book", "en"): 700}
    assert mix_totals(spark, []) == {}


def test_columns_of_the_same_names(spark):
    rows = [(i, f"text {i}", "en", "web", 7, 8, 9, "x", "y") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, whole int, cut int, copies int, size string, shard string")
    mixed = mixing.mix(docs, mixing.domain_of_source(), epochs=1)
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert {(r.whole, r.cut, r.copies, r["size"]) for r in mixed.collect()} == {(7, 8, 1, "x")}
    once = sharding.into_shards(docs, keep=docs.columns)
    again = sharding.into_shards(once, keep=once.columns)
    assert sorted(again.columns) == sorted(once.columns) == sorted({*docs.columns, "text_crc32", "slot"})
    assert {r.doc_id: r.shard for r in again.collect()} == {r.doc_id: r.shard for r in once.collect()}
    assert corpus_pipeline.mixed(spark, docs, "").columns == docs.columns


def test_items_are_found_in_any_case_and_setting(spark):
    item = " ".join(f"word{i}" for i in range(40))
    near = item.replace("word39", "other")
    rows = [(1, f"before {item.upper()} after"), (2, near), (3, item[:150]), (4, None), (5, "x " * 100_000 + item), (6, "clean text only")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word) for r in decontamination.find_items(docs, bench).collect())
    assert got == [(1, 7, 1), (2, 7, 0), (5, 7, 100_000)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, bench).collect()) == [3, 4, 6]
    assert decontamination.find_items(docs, bench.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_drops_copies(spark, odd):
    docs = read_table(spark, odd, "documents")
    out = corpus_pipeline.run(spark, odd)
    assert out.columns[: len(docs.columns)] == docs.columns
    assert 0 < out.count() == out.select("text").distinct().count() < docs.count()
