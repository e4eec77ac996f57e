"""Log-probabilities of documents under a language model and under word counts.

Texts become subword ids once.  The model's neighbour counts cover all training
documents; its attention layer is trained in rounds, in which every task makes a
pass over its part of the training texts and the tasks' weights are averaged.  The
word-count score is exact for any vocabulary: frequent words are looked up in each
task, and the rest are joined with their counts.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm import attention
from geosift.llm.common import fold, table, utf8
from geosift.llm.packing import SPECIAL, encoder, read_ranks
from geosift.session import checkpoint

END_WORD, END_ID = b"\n", SPECIAL["<|endoftext|>"]
SYMBOLS = 1024


class WordIds(dict):
    """The 16-bit subword ids of a word with a space before it, remembered for the most recent ``limit`` words.

    A subword never reaches over a space, so a text's ids are those of its words.
    """

    def __init__(self, ranks: bytes, limit: int = 400_000):
        super().__init__()
        self.encode, self.limit = encoder(ranks), limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids = np.array(self.encode(" " + word.decode()), "<u2").tobytes()
        return ids


def read_texts(docs: DataFrame, ranks: bytes, most_words: int = 500_000) -> DataFrame:
    """Rows of two kinds: (row, subwords) of each text, and (word, n) counts of its training texts.

    ``docs`` has row, text and training.  Subword ids are 16-bit, of the lower-cased words, each with a
    single space before it, and the end mark.  A task hands on its word counts when it knows ``most_words`` words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = pa.schema([("row", pa.int64()), ("training", pa.bool_()), ("subwords", pa.binary()), ("word", pa.binary()),
                        ("n", pa.int64())])

    def counted(words: Counter) -> pa.RecordBatch:
        nothing = pa.nulls(len(words))
        return pa.RecordBatch.from_arrays([nothing.cast(pa.int64()), nothing.cast(pa.bool_()), nothing.cast(pa.binary()),
                                           pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], schema=schema)

    def scan(batches):
        ids, words, end = WordIds(shared.value), Counter(), np.array([END_ID], "<u2").tobytes()
        for batch in batches:
            subwords = []
            for text, training in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                found = text.lower().split()
                subwords.append(b"".join(map(ids.__getitem__, found)) + end)
                if training:
                    words.update(found)
                    words[END_WORD] += 1
            nothing = pa.nulls(len(subwords))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(subwords, pa.binary()),
                                              nothing.cast(pa.binary()), nothing.cast(pa.int64())], schema=schema)
            if len(words) > most_words:
                yield counted(words)
                words.clear()
        yield counted(words)

    return docs.select("row", "text", "training").mapInArrow(
        scan, "row long, training boolean, subwords binary, word binary, n long")


def summed(texts: DataFrame, count, size: int) -> np.ndarray:
    """Sum an array of ``size`` counts over the training texts; ``count`` adds one text's ids to a task's array."""
    def scan(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                count(total, np.frombuffer(ids, "<u2"))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = texts.where("training").select("subwords").mapInArrow(scan, "at long, n long").groupBy("at").agg(
        F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return total


def parts(batches: Iterator[pa.RecordBatch], size: int = 500_000) -> Iterator[list[np.ndarray]]:
    """The subword ids of texts, in lists of about ``size`` subwords."""
    held, n = [], 0
    for batch in batches:
        for ids in batch.column(0).to_pylist():
            held.append(np.frombuffer(ids, "<u2"))
            n += len(held[-1])
            if n >= size:
                yield held
                held, n = [], 0
    if held:
        yield held


def fit(texts: DataFrame, ranks: bytes, rounds: int = 5) -> tuple[attention.Vocabulary, dict[str, np.ndarray]]:
    """Count neighbours over all training texts and train the attention layer on them."""
    spaced = np.zeros(END_ID + 1, int)
    for line in ranks.splitlines():
        token, i = line.split()
        spaced[int(i)] = base64.b64decode(token)[:1] == b" "

    def one(total, ids):
        total += np.bincount(ids, minlength=len(total))

    vocabulary = attention.Vocabulary(summed(texts, one, END_ID + 1), spaced, SYMBOLS)
    symbol = vocabulary.symbol.astype(np.int64)

    def two(total, ids):
        s = symbol[ids]
        np.add.at(total, np.concatenate([s[-1:], s[:-1]]) * SYMBOLS + s, 1)

    vocabulary.with_pairs(summed(texts, two, SYMBOLS**2).reshape(SYMBOLS, SYMBOLS))
    model = attention.new_model(vocabulary)
    for seed in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast((vocabulary, model))

        def learn(batches, seed=seed):
            found = parts(batches)
            if some := next(found, None):
                found = attention.train(shared.value[1], shared.value[0], chain([some], found), seed=seed)
                flat = np.concatenate([w.ravel() for w in found.values()]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["at", "weight"])

        mean = texts.where("training").select("subwords").mapInArrow(learn, "at long, weight double").groupBy("at").agg(F.avg("weight").alias("weight")).toArrow()
        shared.destroy()
        if len(mean):
            flat, at = mean.sort_by("at")["weight"].to_numpy().astype(np.float32), 0
            for name, w in model.items():
                model[name], at = flat[at:at + w.size].reshape(w.shape), at + w.size
    return vocabulary, model


def model_scores(texts: DataFrame, vocabulary: attention.Vocabulary, model: dict[str, np.ndarray]) -> DataFrame:
    """(row, score): the log10-probability of each text."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, model))

    def scan(batches):
        v, m = shared.value
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                found = attention.score(m, v, [np.frombuffer(x, "<u2") for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found / np.log(10))], ["row", "score"])

    return texts.select("row", "subwords").mapInArrow(scan, "row long, score double")


def frequent_words(counts: DataFrame, kinds: int, most: int, longest: int = 64) -> pa.Table:
    """About ``most`` of the most frequent words with their counts, of at most ``longest`` bytes each.

    Words as frequent as the first one left out are left out too.  The cluster finds the least count, so that only
    these words reach the caller, whatever the size of the corpus.
    """
    if kinds > most:
        least = counts.agg(F.percentile_approx("n", 1 - most / kinds)).first()[0]
        counts = counts.where(F.col("n") > least)
    return counts.where(F.length("word") <= longest).select("word", "n").toArrow()


def word_scores(docs: DataFrame, counts: DataFrame, frequent: int = 1 << 18) -> DataFrame:
    """(row, n_tokens, n_known, train_tokens, base_score) by smoothed word counts; ``counts`` has (word, n).

    Rows of ``docs`` with the same number hold the same text, and are scored once.
    """
    totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    total, kinds = totals["n"] or 0, totals["v"]
    scale = float(np.log10(total + 0.5 * (kinds + 1)))
    top = frequent_words(counts, kinds, frequent)
    shared = docs.sparkSession.sparkContext.broadcast(
        dict(zip(top["word"].to_pylist(), (np.log10(top["n"].to_numpy() + 0.5) - scale).tolist())))

    def scan(batches):
        known = shared.value
        schema = pa.schema([("row", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("sum", pa.float64()),
                            ("rare", pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))])
        for batch in batches:
            rows = []
            for row, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = [*text.lower().split(), END_WORD]
                chances = [*map(known.get, words)]
                rare = Counter(w for w, c in zip(words, chances) if c is None) if None in chances else {}
                found = [c for c in chances if c is not None] if rare else chances
                rows.append((row, len(words), len(found), sum(found), [{"word": w, "times": n} for w, n in rare.items()]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    texts = checkpoint(docs.select("row", "text").mapInArrow(
        scan, "row long, n_tokens long, n_known long, sum double, rare array<struct<word: binary, times: long>>")
        .dropDuplicates(["row"]))
    rare = texts.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "word", "left")
    rare = checkpoint(rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - scale)).alias("rest")))
    return texts.drop("rare").join(rare, "row", "left").select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("sum") + F.coalesce("rest", F.lit(0.0))).alias("base_score"))


def score_texts(docs: DataFrame, ranks: bytes, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    Both scores learn from the rows where the column ``held_out`` is false.  Tokens are words in lower case (A-Z)
    and one end mark per text; null texts count as empty.  Rows with equal ids and texts get equal scores, and each
    counts in training.  Without training rows all words are unknown.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), held_out.alias("held_out"))
    docs = docs.withColumns({"row": F.xxhash64("id", "text"), "training": ~F.col("held_out")})
    read = checkpoint(read_texts(docs, ranks))
    counts = checkpoint(read.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    texts = read.where("subwords is not null")
    scores = checkpoint(model_scores(texts, *fit(texts, ranks)))
    words = checkpoint(word_scores(docs, counts))
    once = lambda df: df.dropDuplicates(["row"])
    return docs.select("id", "held_out", "row").join(once(words), "row").join(once(scores), "row").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def scored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's log10-probability, learnt from four folds of five; the fifth is held out.

    ``tokenizer_dir`` holds the subword vocabulary and defaults to the environment variable TOKENIZER_DIR.
    """
    return score_texts(table(spark, tables_dir, "documents"), read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"]),
                       fold("doc_id", 5) == 1)
