"""Long strings that occur more than once, removed wherever they occur.

Comparing all strings of 200 bytes would take a row per byte.  Instead each text
is cut where the smallest hash of a short substring within 200 bytes changes.
Equal strings have equal smallest hashes, so they can only meet within pieces that
share that hash.  Most pieces share it with none, or are copies as a whole; only
the rest, found around the ends of repeated passages, are compared string by
string, in a family of suffix arrays that grows as batches arrive.  Pieces around
a passage so common that one task could not hold them are compared by counting a
digest of each string, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm.common import table, utf8
from geosift.session import checkpoint

PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Texts are hashed this many bytes at a time, and no piece covers more than PIECE string starts.
CHUNK, PIECE = 1 << 20, 512


class SuffixFamily:
    """Sorted arrays of suffixes, each cut to ``length`` bytes, whose sizes grow geometrically.

    A new batch is sorted and looked up in every existing array; then arrays of similar size are merged, so that
    each suffix takes part in a logarithmic number of merges.  ``repeated(n)`` tells which of the ``n`` suffixes added
    so far, numbered in the order of adding, occur more than once.
    """

    def __init__(self, length: int):
        self.kind, self.levels, self.hits = f"S{length}", [], []

    def add(self, text: np.ndarray, starts: np.ndarray, first: int) -> None:
        """Add the suffixes of a byte array at ``starts``, numbered from ``first``."""
        every = np.ndarray(len(text) - int(self.kind[1:]) + 1, self.kind, text, strides=(1,))
        keys, ids = every[starts], np.arange(first, first + len(starts))
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        same = np.flatnonzero(keys[1:] == keys[:-1])
        self.hits += [ids[same], ids[same + 1]]
        for level_keys, level_ids in self.levels:
            at = np.minimum(np.searchsorted(level_keys, keys), len(level_keys) - 1)
            found = level_keys[at] == keys
            self.hits += [ids[found], level_ids[at[found]]]
        self.levels.append((keys, ids))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            keys, ids = (np.concatenate(x) for x in zip(*self.levels[-2:]))
            keys, kept = np.unique(keys, return_index=True)  # one of equal suffixes is enough: all are marked
            self.levels[-2:] = [(keys, ids[kept])]

    def repeated(self, n: int) -> np.ndarray:
        marks = np.zeros(n, bool)
        for ids in self.hits:
            marks[ids] = True
        return marks


@cache
def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base, and their inverses modulo 2**64."""
    inverse = np.uint64(pow(int(PRIME), -1, 1 << 64))
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, p))]) for p in (PRIME, inverse))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes, so that the smallest are chosen at random."""
    h = (h ^ h >> np.uint64(32)) * PRIME
    return h ^ h >> np.uint64(29)


def pieces(text: bytes, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut a text's string starts into pieces: arrays of the shared hash, a hash of the content, start, size and again.

    A piece of size n at p stands for the strings of ``length`` bytes at p to p+n-1; its content is all their bytes.
    ``again`` tells that the substring behind the shared hash recurs nearby, so that a piece may repeat itself.
    """
    powers, inverses = power_table(CHUNK + length)
    for first in range(0, len(text) - length + 1, CHUNK):
        x = np.frombuffer(text, np.uint8, min(len(text) - first, CHUNK + length - 1), first)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((x + np.uint64(1)) * powers[:len(x)])])

        grams = least = mixed((sums[gram:] - sums[:-gram]) * inverses[:len(x) - gram + 1])
        covered, window = 1, length - gram + 1
        while covered < window:
            step = min(covered, window - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        cuts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
        sizes = np.diff(cuts)
        if sizes.max() > PIECE:
            cuts = np.unique(np.concatenate([cuts, *(np.arange(a, a + n, PIECE) for a, n in zip(cuts, sizes) if n > PIECE)]))
            sizes = np.diff(cuts)
        at = cuts[:-1]
        few = np.zeros(1 << 16, bool)
        few[least[at] & np.uint64(0xFFFF)] = True
        values, times = np.unique(grams[few[grams & np.uint64(0xFFFF)]], return_counts=True)
        contents = mixed((sums[at + sizes + length - 1] - sums[at]) * inverses[at])
        yield (least[at].view(np.int64), contents.view(np.int64), at + first, sizes,
               np.isin(least[at], values[times > 1]))


def repeated_spans(docs: DataFrame, length: int = 200, gram: int = 64, task_strings: int = 400_000) -> DataFrame:
    """(row, spans) of every text that holds strings of ``length`` bytes found elsewhere too.

    ``docs`` has ``row``, a key that only rows with equal ids and texts share, and ``text``.  ``spans`` lists
    (start, size) of runs of such strings' starts.  A task compares about ``task_strings`` strings; groups of
    pieces with more are split by string.
    """
    def cut(batches):
        for batch in batches:
            found = [(np.full(len(p[0]), row), *p) for row, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)))
                     if len(text) >= length for p in pieces(text, length, gram)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(t)) for c, t in zip(
                    zip(*found), ("i8", "i8", "i8", "i4", "i4", "?"))], ["row", "least", "content", "start", "size", "again"])

    cuts = checkpoint(docs.mapInArrow(cut, "row long, least long, content long, start int, size int, again boolean"))
    contents = checkpoint(cuts.groupBy("least", "content", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("one"), F.max("again").alias("again")))
    shared = checkpoint(contents.groupBy("least").agg(F.count("*").alias("n"), F.max("again").alias("again")).where(
        "n > 1 or again").select("least"))
    mixed = checkpoint(contents.join(shared, "least", "left_semi").select("least", "content", "size", "copies", "one.*"))

    def take(batches):
        for batch in batches:
            rows = [(p["least"], p["content"], p["size"], p["copies"], text[p["start"]:p["start"] + p["size"] + length - 1])
                    for text, wanted in zip(utf8(batch.column(0)), batch.column(1).to_pylist()) for p in wanted]
            for a in range(0, len(rows), 1024):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[a:a + 1024])],
                                                 ["least", "content", "size", "copies", "bytes"])

    wanted = checkpoint(mixed.groupBy("row").agg(F.collect_list(F.struct("least", "content", "size", "copies", "start")).alias("wanted")))
    parts = checkpoint(among(docs, wanted).dropDuplicates(["row"]).join(wanted, "row").select("text", "wanted").mapInArrow(
        take, "least long, content long, size long, copies long, bytes binary"))

    def compare(batches):
        family, held, total = SuffixFamily(length), [], 0
        for batch in batches:
            least, content, size, copies = (batch.column(i).to_numpy() for i in range(4))
            texts = batch.column(4).to_pylist()
            first = np.cumsum([0, *map(len, texts)])[:-1]
            starts = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            family.add(np.frombuffer(b"".join(texts), np.uint8), starts, total)
            held.append((least, content, size, copies))
            total += len(starts)
        if held:
            least, content, size, copies = (np.concatenate(c) for c in zip(*held))
            marks = family.repeated(total) | np.repeat(copies > 1, size)
            edge = np.diff(np.concatenate([[0], marks, [0]]).astype(np.int8))
            inner = np.cumsum(size)[:-1]
            edge_at = np.zeros(total + 1, bool)
            edge_at[inner] = marks[inner - 1] & marks[inner] if total else False
            a, b = np.sort(np.concatenate([np.flatnonzero(edge == 1), np.flatnonzero(edge_at)])), np.sort(
                np.concatenate([np.flatnonzero(edge == -1), np.flatnonzero(edge_at)]))
            of = np.searchsorted(np.cumsum(size), a, "right")
            yield pa.RecordBatch.from_arrays([pa.array(least[of]), pa.array(content[of]), pa.array(size[of]), pa.array(
                a - (np.cumsum(size) - size)[of]), pa.array(b - a)],
                ["least", "content", "size", "skip", "run"])

    # One row for every ``task_strings`` strings at most, so this is small beside the texts.
    crowded = checkpoint(parts.groupBy("least").agg(F.sum("size").alias("strings")).where(
        F.col("strings") > task_strings).select("least"))
    tasks = int((parts.agg(F.sum("size")).first()[0] or 0) // task_strings + 1)
    partly = checkpoint(parts.join(F.broadcast(crowded), "least", "left_anti").repartition(tasks, "least").mapInArrow(
        compare, "least long, content long, size long, skip long, run long").unionByName(
        repeated_runs(parts.join(F.broadcast(crowded), "least", "left_semi"), length)))
    whole = contents.where("copies > 1").join(shared, "least", "left_anti").select(
        "least", "content", "size", F.lit(0).alias("skip"), F.col("size").alias("run"))
    found = checkpoint(whole.unionByName(partly))
    return checkpoint(cuts.join(found, ["least", "content", "size"]).groupBy("row").agg(F.collect_list(
        F.struct((F.col("start") + F.col("skip")).alias("start"), F.col("run").alias("size"))).alias("spans")))


def repeated_runs(parts: DataFrame, length: int) -> DataFrame:
    """Runs (least, content, size, skip, run) of repeated strings in pieces, found by counting the strings' digests."""
    def digests(batches):
        from xxhash import xxh3_128_digest

        for batch in batches:
            least, content, size, copies = (batch.column(i).to_numpy() for i in range(4))
            strings = [xxh3_128_digest(text[i:i + length]) for text, n in zip(batch.column(4).to_pylist(), size.tolist())
                       for i in range(n)]
            skip = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.repeat(c, size)) for c in (least, content, size, copies)), pa.array(skip), pa.array(strings, pa.binary())],
                ["least", "content", "size", "copies", "skip", "digest"])

    piece = ["least", "content", "size"]
    strings = checkpoint(parts.mapInArrow(
        digests, "least long, content long, size long, copies long, skip long, digest binary"))
    repeated = strings.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1")
    starts = strings.join(repeated, "digest", "left_semi").groupBy(*piece).agg(F.sort_array(F.collect_list("skip")).alias("skips"))
    # Starts in a row differ from their places in the list by the same number.
    return starts.select(*piece, F.posexplode("skips").alias("nth", "skip")).groupBy(
        *piece, (F.col("skip") - F.col("nth")).alias("gap")).agg(F.min("skip").alias("skip"), F.count("*").alias("run")).drop("gap")


def slot(column: str = "row", slots: int = 1 << 20):
    return F.pmod(F.xxhash64(column), F.lit(slots)).alias("slot")


def among(docs: DataFrame, keys: DataFrame, inside: bool = True) -> DataFrame:
    """The rows of ``docs`` whose ``row`` may be among ``keys``, or those whose is surely not; no text is shuffled.

    What is broadcast is a set of at most 2**20 hashed keys.
    """
    return docs.join(F.broadcast(keys.select(slot()).distinct()), slot() == F.col("slot"),
                     "left_semi" if inside else "left_anti")


def without_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                    task_strings: int = 400_000) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row: its text without strings that occur elsewhere too.

    Every byte covered by a string of ``length`` bytes that also starts at another place, in the same text or
    another, is removed; ``kept`` has the other bytes in UTF-8 (a cut may part a character), ``n_spans`` counts the
    maximal removed runs.  Null texts count as empty.  Rows with equal ids and texts repeat each other like any.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    docs = docs.select(F.xxhash64("id", "text").alias("row"), "text", "id")
    spans = repeated_spans(docs.select("row", "text"), length, task_strings=task_strings)

    def remove(batches):
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
                edges = np.zeros(len(text) + 1, np.int64)
                for s in found or ():
                    edges[s["start"]] += 1
                    edges[s["start"] + s["size"] + length - 1] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc, len(text), len(text) - len(kept), int((np.diff(gone, prepend=False) & gone).sum()), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    touched = among(docs, spans).join(spans, "row", "left").select("id", "text", "spans").mapInArrow(
        remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    whole = among(docs, spans, inside=False).select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return touched.unionByName(whole).withColumnRenamed("id", id_col)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return without_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
