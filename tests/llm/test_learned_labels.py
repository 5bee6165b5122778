import os

from pyspark.sql import functions as F

from lowrank.llm import language, toxicity
from lowrank.sources.tables import read_table


def test_toxic_documents_are_found_and_others_left_alone(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    got = toxicity.document_toxicity(spark, sf001).filter("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in got if r.toxic == 1]
    clean = [r.predicted for r in got if r.toxic == 0]
    assert sum(toxic) >= 0.7 * len(toxic) and sum(clean) <= 0.05 * len(clean)


def test_folding_and_exceptions():
    automaton = toxicity._automaton({"idiot": 5.0, "clown": 4.0})
    assert toxicity._figures("You 1D10T!", automaton)[0] > 1
    assert toxicity._figures("an іdіоt", automaton)[0] > 1  # Cyrillic look-alikes
    assert toxicity._figures("a clown fish", automaton) == (0.0, 0.0)


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 1), (3, "x " * 50_000, 0)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score(docs, labels, F.lit(False)).collect()] == [0.5] * 3


def test_held_out_languages(spark, sf001):
    langs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    got = language.document_languages(spark, sf001).filter("held_out").join(langs, "doc_id").filter("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)


def test_texts_without_letters_or_languages(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY)
    rows = [(1, "the house is old", "en"), (2, "das Haus ist alt", "de"), (3, None, "en"), (4, "12 34!", None), (5, "Haus" * 400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.predict(docs, F.lit(False), path).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "de"}
    assert {r.lang_pred for r in language.predict(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False), path).collect()} == {"und"}


def test_segmentations_add_up():
    pieces = language.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    chances = language.np.full((len(pieces.hashes), 1), 0.1)
    found = language.segments([b"ab"], pieces)
    # "ab" is a piece and so are both letters: one piece, or two.
    assert abs(language.forward(found, chances)[found.lasts][0, 0] - 0.11) < 1e-12
