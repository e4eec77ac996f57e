"""Toxic documents by multiple-instance learning.

Labels say only that a document is toxic, not where.  So a document counts as
toxic if any of its sentences is (noisy-or: 1 minus the product of the sentences'
chances of being harmless), and the sentence model is trained through that
formula.  Two corrections keep long texts from becoming toxic by their length: the
chance that no word explains counts once a document, not once a sentence, and weak
signs count by how dense they are.  What the model learns about sentences then
shows which ones offend.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm.common import fold, row_key, table, without_rows
from geosift.session import checkpoint

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
OUTPUT = pa.schema([("id", pa.int64()), ("score", pa.float64()), ("offending", pa.list_(pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])


#: Features are numbered by a hash of this many values; the few that share a number share a weight.
FEATURES = 1 << 22


def features(word: str) -> list[int]:
    """A word and its beginnings of two to eight letters, so that inflected and compound forms are known too."""
    return [crc32(x.encode("utf-8", "surrogatepass")) % FEATURES for x in (
        f"={word}", *(word[:n] for n in range(2, min(len(word), 8) + 1)))]


class WordScores(dict):
    """The summed weight of a word's features, remembered for the most recent ``limit`` different words."""

    def __init__(self, weights: dict[int, float], limit: int = 1 << 19):
        super().__init__()
        self.weights, self.limit = weights, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        self[word] = score = sum(self.weights.get(f, 0.0) for f in features(word))
        return score


class WordFeatures(dict):
    """The places in ``index`` of a word's features, remembered for the most recent ``limit`` different words."""

    def __init__(self, index: dict[int, int], limit: int = 1 << 17):
        super().__init__()
        self.index, self.limit = index, limit

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = [self.index[f] for f in features(word) if f in self.index]
        return found


def sentence_logits(text: str, scores: WordScores, bias: float) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The sentences of a text as (start, end), and each one's log-odds of being toxic."""
    found = [(m.span(), WORD.findall(m[0].lower())) for m in SENTENCE.finditer(text)]
    found = [(span, words) for span, words in found if words]
    return [span for span, _ in found], bias + np.array([sum(map(scores.__getitem__, words)) for _, words in found])


def harm(z: np.ndarray, bias: float, sentences: np.ndarray | int, usual: int = 100,
         strong: float = 0.7) -> tuple[np.ndarray, np.ndarray]:
    """What sentences of log-odds ``z`` add to -log(1 - P(toxic)) of their document, and the share of it that counts.

    At ``bias`` or below it is nothing.  A sentence whose chance reaches ``strong`` counts in full; the others count
    as much together as in a text of ``usual`` sentences if their document has more (``sentences``).
    """
    found = np.maximum(np.logaddexp(0, z) - np.logaddexp(0, bias), 0)
    share = np.where(found >= -np.log(1 - strong), 1.0, np.minimum(1, usual / np.maximum(sentences, 1)))
    return found * share, share * (z >= bias)


def train(texts: Iterable[str], toxic: np.ndarray, weight: np.ndarray, min_docs: int = 5, min_excess: float = 4.0,
          epochs: int = 40, batch: int = 256, rate: float = 0.3, seed: int = 0) -> tuple[dict[int, float], float]:
    """Feature weights and bias of the sentence model, fitted to document labels by AdaGrad.

    ``texts`` is gone through twice, and one text at a time is held.  ``weight`` is each document's weight in the
    loss.  Only features in at least ``min_docs`` documents, more of
    them toxic than chance allows by ``min_excess`` standard deviations, take part: otherwise the model learns
    the training documents by their rare words.
    """
    docs_with, share = np.zeros((2, FEATURES), np.int32), toxic.mean() if len(toxic) else 0.0
    for text, label in zip(texts, toxic.astype(int).tolist()):
        words = set(WORD.findall(text.lower()))
        docs_with[label, np.unique(np.fromiter(chain.from_iterable(map(features, words)), np.int64))] += 1
    n = docs_with.sum(0)
    telling = np.flatnonzero((n >= min_docs) & (docs_with[1] - n * share > min_excess * np.sqrt(n * share * (1 - share))))
    index = {f: i for i, f in enumerate(telling.tolist())}
    known = WordFeatures(index)
    docs = []  # of each: features by sentence, their sentences (those without any left out), how many, and how many in all
    for text in texts:
        rows = [[i for w in words for i in known[w]] for s in SENTENCE.finditer(text.lower()) if (words := set(WORD.findall(s[0])))]
        n, rows = len(rows), [r for r in rows if r]
        docs.append((np.array(list(chain.from_iterable(rows)), np.int32),
                     np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows]), len(rows), n))
    w, squares, bias, bias_square = np.zeros(len(index)), np.full(len(index), 1e-3), -5.0, 1e-3
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            sizes = np.array([docs[d][2] for d in chosen])
            first = np.cumsum(sizes) - sizes
            at_feature = np.concatenate([docs[d][0] for d in chosen])
            at_sentence = np.concatenate([docs[d][1] + f for d, f in zip(chosen, first)]).astype(np.int64)
            doc_of = np.repeat(np.arange(len(chosen)), sizes)
            z = bias + np.bincount(at_sentence, w[at_feature], len(doc_of))
            added, share = harm(z, bias, np.array([docs[d][3] for d in chosen])[doc_of])
            total = np.logaddexp(0, bias) + np.bincount(doc_of, added, len(chosen))  # -log(1 - P(toxic))
            pull = np.where(toxic[chosen], -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0) * weight[chosen]
            pull /= len(chosen)
            base, felt = 1 / (1 + np.exp(-bias)), pull[doc_of] * share
            slope = felt / (1 + np.exp(-z))
            bias_slope = base * pull.sum() + (slope - base * felt).sum()
            g = np.bincount(at_feature, slope[at_sentence], len(w))
            squares += g * g
            w -= rate * g / np.sqrt(squares)
            bias_square += bias_slope ** 2
            bias -= rate * bias_slope / np.sqrt(bias_square)
    return {f: float(w[i]) for f, i in index.items() if abs(w[i]) > 1e-4}, float(bias)


class Texts:
    """The texts of a table in a fixed order, read anew each time, with one partition of them in memory."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def __iter__(self):
        return (r[0] for r in self.rows.toLocalIterator())


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 4000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> tuple[dict[int, float], float]:
    """Train the sentence model on labelled documents: feature weights and bias.

    The training sample has up to ``per_label`` toxic and as many harmless documents of any length, chosen by a
    hash of their ids; weights in the loss restore how common each label is.
    Rows with a null label or id are not labelled.  Without toxic or harmless examples every score is near 0.
    """
    labels = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).where(
        "_id is not null and _toxic in (0, 1)")
    common = {r["_toxic"]: r["count"] for r in labels.groupBy("_toxic").count().collect()}
    chosen = labels.where("_toxic = 1").orderBy(F.xxhash64("_id"), "_id").limit(per_label).unionByName(
        labels.where("_toxic = 0").orderBy(F.xxhash64("_id"), "_id").limit(per_label))
    sample = checkpoint(docs.select(F.col(id_col).alias("_doc"), F.coalesce(text_col, F.lit("")).alias("_text")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_id", "_text", "_toxic")).orderBy("_id", "_toxic", "_text")
    toxic = sample.select("_toxic").toPandas()["_toxic"].to_numpy() == 1
    share = np.array([common.get(0, 0), common.get(1, 0)]) / max(1, sum(common.values()))
    seen = np.array([(~toxic).sum(), toxic.sum()]) / max(1, len(toxic))
    return train(Texts(sample.select("_text")), toxic, (share / np.maximum(seen, 1e-9))[toxic.astype(int)])


def score(docs: DataFrame, weights: dict[int, float], bias: float, threshold: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, score, offending) of every document: the chance that it is toxic, and the sentences that are.

    ``offending`` has the place (start and end character) and score of each sentence that reaches ``threshold``.
    The score of a text without words, or a null text, is 0.  Every row is scored for itself, repeats included.
    """
    def scan(batches):
        scores = WordScores(weights)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                spans, z = sentence_logits(text or "", scores, bias)
                toxic = 1 / (1 + np.exp(-z))
                total = np.logaddexp(0, bias) + harm(z, bias, len(z))[0].sum() if spans else 0.0
                rows.append({"id": doc_id, "score": float(-np.expm1(-total)), "offending": [
                    {"start": spans[i][0], "end": spans[i][1], "score": toxic[i]} for i in np.flatnonzero(toxic >= threshold)]})
            yield pa.RecordBatch.from_pylist(rows, OUTPUT)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        scan, "id long, score double, offending array<struct<start: long, end: long, score: double>>").withColumnRenamed(
        "id", id_col)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, whatever their id; all columns stay."""
    weights, bias = fit(docs, labels, id_col=id_col, text_col=text_col)
    key = row_key(id_col, text_col)
    toxic = score(docs.select(key.alias("row"), text_col), weights, bias, id_col="row", text_col=text_col).where(
        F.col("score") >= threshold)
    return without_rows(docs, key, toxic.withColumn("stays", F.lit(False)))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of two folds of three; the third is held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    weights, bias = fit(docs, labels.where(fold("doc_id", 3) != 1))
    return score(docs, weights, bias).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "offending")
