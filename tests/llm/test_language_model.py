import math
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lowrank.llm import language_model
from lowrank.llm.language_model import build_levels, log_chances, score
from lowrank.sources.tables import read_table


def model(data, order):
    grams, contexts = [], []
    for length in range(order + 1):
        counts = Counter(data[i - length : i + 1] for i in range(order, len(data)))
        totals = Counter()
        for gram, n in counts.items():
            totals[gram[:-1]] += n
        for table, into in ((counts, grams), (totals, contexts)):
            into.append((np.array([int.from_bytes(k) for k in table]), np.array(list(table.values()))))
    return build_levels(contexts, grams)


def test_chances_of_all_bytes_sum_to_one():
    levels = model(b"\n\nabracadabra abracadabra banana\n", 2)
    for context in (b"ab", b"ra", b"zz", b"xa", b"na"):
        codes = np.array([int.from_bytes(context + bytes([b])) for b in range(256)])
        assert math.isclose((10 ** log_chances(codes, levels)).sum(), 1, rel_tol=1e-9)


def test_scores_and_word_counts(spark):
    rows = [(i, t) for i, t in enumerate(["the cat sat on the mat", "The dog sat", None, "", "  the\tcat ", "zebra cat", "the cat sat"] * 3)]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows] + [(None, "the cat", 0)], "doc_id long, text string, n long")
    got = score(docs, F.coalesce(F.col("doc_id") % 7 == 5, F.lit(False))).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for i, t in [*rows, (None, "the cat")]}
    counts = Counter(w for i, ws in tokens.items() if i is None or i % 7 != 5 for w in ws)
    total = sum(counts.values())
    assert len(got) == len(tokens)
    for r in got:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    known = {r.doc_id: r.score for r in got}
    assert known[6] > known[5]


def test_no_documents(spark):
    assert score(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0


def test_rare_contexts_count_in_a_large_corpus(spark):
    rows = [(i, "the cat sat on the mat " * 5000) for i in range(30)] + [(99, "qzxjkv wvy")]
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(False)).collect()}
    # After its first byte, each of the eleven others (one space and the end added) has a context of its own.
    assert math.isclose(got[99], math.log10(0.5 / 31) + 11 * math.log10(0.5), rel_tol=1e-9)


def plain_score(text, training, order=6):
    """The model's score of one text, from a dictionary of all contexts."""
    def stream(t):
        return b"\n" * order + b"".join(w.lower() + b" " for w in re.findall(rb"[^\x20\x09-\x0D]+", t.encode())) + b"\n"

    seen = {}
    for t in training:
        data = stream(t)
        for i in range(order, len(data)):
            for length in range(order + 1):
                seen.setdefault(data[i - length : i], Counter())[data[i]] += 1
    data, total = stream(text), 0.0
    for i in range(order, len(data)):
        ruled_out = set()
        for length in range(order, -1, -1):
            counts = seen.get(data[i - length : i])
            if counts is None:
                continue
            left = {b: n for b, n in counts.items() if b not in ruled_out}
            whole = sum(left.values())
            if data[i] in left:
                total += math.log10((left[data[i]] - 0.5) / whole)
                break
            if whole:
                total += math.log10(len(left) / 2 / whole)
            ruled_out |= set(counts)
        else:
            total -= math.log10(256 - len(ruled_out))
    return total


def test_equal_to_a_plain_model(spark, monkeypatch):
    texts = ["the cat sat on the mat", "The catalogue of thematic mats", "no cat, no mat: nothing matters", "zyx é cat", "", "thematic cat"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr("lowrank.llm.language_model.CHUNK_BYTES", 40)
    got = {r.doc_id: r.score for r in score(docs, F.col("doc_id") % 5 == 3).collect()}
    training = [t for i, t in enumerate(texts) if i % 5 != 3]
    assert all(math.isclose(got[i], plain_score(t, training), rel_tol=1e-9) for i, t in enumerate(texts))


def test_memory_of_a_chunk(monkeypatch):
    """A chunk of different codes is put in order a share at a time, not all at once."""
    monkeypatch.setattr(language_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    letters = np.random.default_rng(1).integers(97, 123, 6_000_000, dtype=np.uint8)
    texts = [part.tobytes().decode() for part in np.split(letters, 600)]
    ids = pa.array(range(600))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array([False] * 600), pa.array(texts)], ["doc_id", "text_key", "held_out", "text"])
    tracemalloc.start()
    packets = sum(len(rows) - rows["part"].null_count for rows in language_model._chunks(256)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert packets == 257
    assert peak < 30 * len(letters), peak / len(letters)


def test_moved_texts_are_packed_tightly(spark, sf001):
    """Whole texts are the largest part of what goes through the shuffle."""
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").orderBy("doc_id").limit(400).toArrow().combine_chunks().to_batches()[0]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))) as stream:
        stream.write_batch(docs)
    packed = language_model._pack_documents(docs)
    assert len(packed) < 0.97 * sink.getvalue().size
    assert language_model._unpack_documents(pa.scalar(packed, pa.binary())).equals(docs)
