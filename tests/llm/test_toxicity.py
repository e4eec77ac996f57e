import os
import zlib

import numpy as np

from geosift.llm.toxicity import WordScores, features, fit, score, sentence_logits, toxic_documents, train, without_toxic


def ranking_quality(scores, toxic):
    """The chance that a toxic document scores above a harmless one."""
    rank = np.argsort(np.argsort(scores))
    return (rank[toxic].sum() - toxic.sum() * (toxic.sum() - 1) / 2) / (toxic.sum() * (~toxic).sum())


def test_held_out_documents(spark, tables_dir):
    tables = os.path.join(os.path.dirname(tables_dir), "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    out = toxic_documents(spark, tables).collect()
    assert len(out) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in out)
    judged = [r for r in out if r.held_out and r.doc_id in labels]
    toxic = np.array([labels[r.doc_id] == 1 for r in judged])
    flagged = np.array([r.predicted == 1 for r in judged])
    assert ranking_quality(np.array([r.score for r in judged]), toxic) > 0.93
    assert toxic[flagged].mean() > 0.9 and flagged[toxic].mean() > 0.7


def test_finds_the_offending_sentence(spark):
    # Made up for the test: "grobian" is the only word that toxic documents share.
    harmless = [f"All is well {i}. The sun shines over hill {i % 7}." for i in range(60)]
    texts = harmless + [t + " You grobian!" for t in harmless]
    weights, bias = train(texts, np.arange(120) >= 60, np.ones(120))
    rows = [(1, "Good day. You GROBIAN you. Bye.", 1.0), (2, "Good day.", 1.0), (3, None, 1.0), (4, "...", 1.0),
            (5, "fine words here. " * 30_000, 1.0), (None, "grobian", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    out = {r.doc_id: r for r in score(docs, weights, bias).collect()}
    assert [rows[0][1][s.start:s.end] for s in out[1].offending] == [" You GROBIAN you"]
    assert out[1].score > 0.7 and out[None].score > 0.7 and out[2].score < 0.3
    assert out[3].score == out[4].score == 0 and out[5].offending == []
    assert out[5].score < 0.7


def test_length_alone_is_not_toxic(spark):
    # Made up for the test: "dull" is a weak sign, "grobian" a strong one.
    weights = {features("dull")[0]: 1.0, features("grobian")[0]: 9.0}
    clean = "Fine words here. A dull day. " * 50_000
    docs = spark.createDataFrame([(1, clean), (2, clean + "You grobian."), (3, "Fine words here.")], "doc_id long, text string")
    out = {r.doc_id: r.score for r in score(docs, weights, -5.0).collect()}
    assert out[1] < 0.7 < out[2] and out[3] < 0.01


def test_long_labelled_texts_take_part_in_training(spark):
    # Made up for the test: "grobian" is the only word that toxic documents share.
    filler = "The sun shines over the hill. " * 2000
    docs = spark.createDataFrame([(i, filler + ("You grobian!" if i % 2 else "Bye.")) for i in range(60)], "doc_id long, text string")
    weights, bias = fit(docs, docs.selectExpr("doc_id", "doc_id % 2 as toxic"))
    assert sentence_logits("You grobian", WordScores(weights), bias)[1][0] > 1


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, "c", "y")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert sorted(without_toxic(docs, labels).collect(), key=str) == sorted(docs.collect(), key=str)
    assert without_toxic(docs.limit(0), labels.limit(0)).count() == 0
    assert len(sentence_logits("a. b! c", WordScores({}), 0.0)[0]) == 3 and fit(docs, labels)[0] == {}
