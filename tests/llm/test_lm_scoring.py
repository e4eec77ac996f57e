import math
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geosift.llm import attention
from geosift.llm.lm_scoring import frequent_words, score_texts, scored_documents, summed, word_scores
from geosift.llm.packing import read_ranks


@pytest.fixture
def small():
    rng = np.random.default_rng(1)
    texts = [np.append(rng.integers(0, 11, n), 11) for n in (0, 1, 23, 24, 25, 400)]
    v = attention.Vocabulary(np.bincount(np.concatenate(texts)).astype(float), np.arange(12) % 2, symbols=8, classes=4)
    v.with_pairs(rng.integers(0, 5, (8, 8)).astype(float))
    m = {k: w + rng.normal(0, 0.3, w.shape).astype(np.float32) for k, w in attention.new_model(v, 4).items()}
    return texts, v, m


def test_chances_of_all_next_subwords_sum_to_one(small):
    texts, v, m = small
    seen = np.array([[7, 3, 2, 5]] * 8)
    following = np.tile(np.arange(8)[:, None], 4)
    chances = np.exp(attention.log_chances(m, v, seen, following, 0))
    assert np.allclose(chances.sum(0), 1, atol=1e-4)
    assert np.isclose(np.exp(v.rare[v.symbol == 7]).sum(), 1, atol=1e-4)


def test_windows_score_each_subword_once_and_see_only_the_past(small):
    texts, v, m = small
    together = attention.score(m, v, texts, rows=3)
    for text, found in zip(texts, together):
        total, symbols = v.rare[text].sum(dtype=float), v.symbol[text].astype(int)
        for i in range(len(text)):  # one place at a time, with the context its window gives it
            first = i // 24 * 24 - 8
            seen = [symbols[j - 1] if j > 0 else symbols[-1] for j in range(first, i + 1)]
            total += float(attention.log_chances(m, v, np.array([seen]), np.array([[0] * (len(seen) - 1) + [symbols[i]]]), len(seen) - 1)[0, 0])
        assert found == pytest.approx(total, abs=1e-2)


def test_slopes_match_small_steps(small):
    _, v, m = small
    rng = np.random.default_rng(2)
    seen, following, real = rng.integers(0, 8, (5, 32)), rng.integers(0, 8, (5, 32)), rng.random((5, 32)) < 0.8
    loss = lambda m: -(attention.log_chances(m, v, seen, following, 0) * real).sum(dtype=float) / real.sum()
    for name, g in attention.gradients(m, v, seen, following, real).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        up, down = ({**m, name: m[name].copy()} for _ in range(2))
        up[name][at] += 0.02
        down[name][at] -= 0.02
        assert (loss(up) - loss(down)) / 0.04 == pytest.approx(g[at], rel=0.05)


@pytest.mark.parametrize("strength", [1, 1000])
def test_slopes_leave_out_places_that_only_give_context(small, strength):
    _, v, m = small
    m = m | {"out": m["out"] * np.float32(strength)}
    rng = np.random.default_rng(3)
    seen, following, real = rng.integers(0, 8, (5, 32)), rng.integers(0, 8, (5, 32)), rng.random((5, 32)) < 0.8
    real[:, :8] = False
    whole, part = attention.gradients(m, v, seen, following, real), attention.gradients(m, v, seen, following, real, skip=8)
    for name, g in whole.items():
        assert np.isfinite(g).all() and np.abs(g).max() > 0
        assert np.allclose(part[name], g, rtol=1e-3, atol=1e-4 * np.abs(g).max())


def plain_word_scores(texts):
    """texts: id -> (text, training)"""
    words = {i: (t or "").encode().lower().split() + [None] for i, (t, _) in texts.items()}
    counts = Counter(w for i, (_, training) in texts.items() if training for w in words[i])
    total = sum(counts.values())
    chance = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    return {i: (len(ws), sum(counts[w] > 0 for w in ws), total, pytest.approx(sum(map(chance, ws)), abs=1e-6)) for i, ws in words.items()}


def test_odd_texts(spark):
    texts = [None, "", " \t", "A b", "a B c", "É é <|endoftext|>", "x " * 50_000, "new words only", "a b"]
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    ranks = read_ranks(os.environ["TOKENIZER_DIR"])
    out = {r.doc_id: r for r in score_texts(docs, ranks, F.col("doc_id") >= 7).collect()}
    want = plain_word_scores({i: (t, i < 7) for i, t in enumerate(texts)})
    assert {i: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for i, r in out.items()} == want
    assert all(r.score < 0 for r in out.values()) and out[0].score == out[1].score == out[2].score
    assert score_texts(docs, ranks, F.lit(True)).where("n_known > 0 or train_tokens > 0").count() == 0
    assert score_texts(docs.limit(0), ranks, F.lit(False)).count() == 0


def test_repeated_rows_do_not_count_rare_words_twice(spark):
    counts = spark.createDataFrame([(b"a", 5), (b"b", 1), (b"\n", 3)], "word binary, n long")
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c")], "row long, text string")
    out = {r.row: r[1:] for r in word_scores(docs, counts, frequent=1).collect()}
    assert out[1] == out[2] and out[1][:2] == (4, 3)


def peak_mb(job):
    """What ``job`` gives, and the most memory that Python objects took here meanwhile."""
    tracemalloc.start()
    try:
        return job(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_counts_are_collected_as_arrays(spark):
    texts = spark.createDataFrame([(True, b"\1\0"), (True, b"\2\0"), (False, b"\3\0")], "training boolean, subwords binary")

    def count(total, ids):
        total += ids[0]

    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # the default of a plain session
    try:
        total, peak = peak_mb(lambda: summed(texts, count, 200_000))
    finally:
        spark.conf.set(setting, before)
    assert (total == 3).all() and len(total) == 200_000
    assert peak < 20


def test_long_words_stay_on_the_cluster(spark):
    long = F.concat(F.col("id").cast("string"), F.lit("x" * 10_000))  # made up for the test
    counts = spark.range(3000).select(long.cast("binary").alias("word"), F.lit(1).cast("long").alias("n"))
    docs = spark.range(1).select(F.lit(7).cast("long").alias("row"), F.concat_ws(" ", long, F.lit("new")).alias("text"))
    (found,), peak = peak_mb(lambda: word_scores(docs, counts).collect())
    assert (found.n_tokens, found.n_known, found.train_tokens) == (3, 1, 3000)
    assert found.base_score == pytest.approx(math.log10(1.5 / 4500.5) + 2 * math.log10(0.5 / 4500.5))
    assert peak < 10


def test_frequent_words_are_those_above_the_first_left_out(spark):
    counts = spark.createDataFrame([(b"a", 5), (b"b", 4), (b"c", 2), (b"d", 2), (b"e", 1)], "word binary, n long")
    found = lambda most: sorted(frequent_words(counts, 5, most)["word"].to_pylist())
    assert [found(n) for n in (1, 2, 3, 5)] == [[b"a"], [b"a", b"b"], [b"a", b"b"], [b"a", b"b", b"c", b"d", b"e"]]


def test_training_in_parts_lowers_the_loss(small):
    texts, v, m = small
    trained = attention.train(m, v, iter([texts[:3], texts[3:]] * 20))
    assert attention.score(trained, v, texts).sum() > attention.score(m, v, texts).sum()


def test_held_out_documents(spark, tables_dir_small):
    rows = spark.read.parquet(f"{tables_dir_small}/documents.parquet").collect()
    held_out = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in rows}
    out = scored_documents(spark, tables_dir_small).collect()
    assert {r.doc_id: r.held_out for r in out} == held_out
    want = plain_word_scores({r.doc_id: (r.text, not held_out[r.doc_id]) for r in rows})
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in out} == want


def test_model_beats_word_counts_on_held_out_documents(spark, tables_dir):
    out = scored_documents(spark, os.path.join(os.path.dirname(tables_dir), "sf0.1")).where("held_out")
    total = out.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > total.base
