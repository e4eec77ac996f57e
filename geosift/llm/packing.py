"""Best-fit packing of tokenised documents into fixed-length training sequences.

How well documents pack depends only on their lengths, and there are at most
``capacity`` different lengths.  So the driver plans with a count per length:
lengths above a third of the capacity are matched greedily, at most two to a
sequence, and shorter ones go where the gap left over is tightest.  The plan is a
short list of runs ("the 1000 pieces of length 300 from rank 0 go into sequences
5000 to 5999 at offset 700"), and every piece finds its place by its rank among
the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosift.llm.common import table
from geosift.session import checkpoint

#: How the byte-level vocabulary splits a text before merging, and its end-of-text token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
SPECIAL_PARTS = re.compile("(" + "|".join(map(re.escape, SPECIAL)) + ")")
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())])
PIECES_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def read_ranks(tokenizer_dir: str) -> bytes:
    """The byte-level vocabulary: one base64 token and its id per line."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoder(ranks: bytes):
    """A function from a text to its token ids; gives the ids of the vocabulary's JSON form, several times faster.

    ``SPLIT`` looks ahead within white space, which its matcher gives up on after about a million characters.  So
    long white space is taken out first, all but the last character if a word follows: just what ``SPLIT`` would match.
    """
    import tiktoken

    merges = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
    coding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, special_tokens=SPECIAL, mergeable_ranks=merges)
    blank = tiktoken.Encoding("blank", pat_str=r"\s+", special_tokens={}, mergeable_ranks=merges)

    def encode(text: str) -> list[int]:
        if not LONG_SPACE.search(text):
            return coding.encode(text, allowed_special="all")
        ids: list[int] = []
        for part in SPECIAL_PARTS.split(text):
            at = 0
            for space in LONG_SPACE.finditer(part) if part not in SPECIAL else ():
                end = space.end() - (space.end() < len(part))
                ids += coding.encode_ordinary(part[at:space.start()]) + blank.encode_ordinary(part[space.start():end])
                at = end
            ids += coding.encode(part[at:], allowed_special="all")
        return ids

    return encode


def pieces_of(docs: DataFrame, ranks: bytes, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenise each document and cut it into pieces of at most ``capacity`` ids, the shorter piece first.

    ``nth`` numbers the pieces of one length within a task (``part``).
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches):
        encode, part, seen = encoder(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, seen[b - a]))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, PIECES_DDL)


def plan_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first rank, last rank, first sequence, offset, each) that pack ``counts[length]`` pieces.

    A run puts ``each`` pieces side by side into every sequence of a range.  Sequences with the same gap are
    kept as ranges, so the work depends on the number of different lengths and not on the number of pieces.
    """
    left, rank, runs, opened = dict(counts), Counter(), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges (first sequence, how many)

    def put(length: int, first: int, sequences: int, offset: int, each: int = 1) -> None:
        runs.append((length, rank[length], rank[length] + sequences * each - 1, first, offset, each))
        rank[length] += sequences * each
        left[length] -= sequences * each

    lengths = sorted((n for n, count in counts.items() if count), reverse=True)
    large = [n for n in lengths if 3 * n > capacity]
    for n in large:
        while left[n]:
            mate = next((m for m in large if m <= capacity - n and left[m] > (m == n)), 0)
            pairs = left[n] if not mate else left[n] // 2 if mate == n else min(left[n], left[mate])
            put(n, opened, pairs, 0)
            if mate:
                put(mate, opened, pairs, n)
            gaps.setdefault(capacity - n - mate, []).append((opened, pairs))
            opened += pairs
    for n in lengths[len(large):]:
        while left[n]:
            gap = min((g for g, ranges in gaps.items() if ranges and g >= n), default=0)
            if not gap:
                gap, more = capacity, -(-left[n] // (capacity // n))
                gaps[gap] = [(opened, more)]
                opened += more
            first, free = gaps[gap].pop()
            each = min(gap // n, left[n])
            used = min(free, left[n] // each)
            put(n, first, used, capacity - gap, each)
            gaps.setdefault(gap - n * each, []).append((first, used))
            if used < free:
                gaps[gap].append((first + used, free - used))
    return runs


def pack(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids and then ``end_id``; null and empty texts are the end token alone.  Only
    documents longer than a sequence are cut, into full sequences with the remainder as the first piece.
    Rows that repeat an id are packed as documents of their own; a null id stays null.
    """
    pieces = checkpoint(pieces_of(docs, ranks, capacity, end_id, id_col, text_col))
    per_part = checkpoint(pieces.groupBy("length", "part").count())
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        plan_runs(counts, capacity), "length long, first_rank long, last_rank long, first_sequence long, at long, each long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = checkpoint(per_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    ranked = pieces.join(starts, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.join(F.broadcast(runs), (ranked.length == runs.length) & F.col("rank").between(
        F.col("first_rank"), F.col("last_rank"))).select(
        F.col("doc_id").alias(id_col), "piece", "start", ranked.length, "ids_crc32",
        F.expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        (F.col("at") + (F.col("rank") - F.col("first_rank")) % F.col("each") * ranked.length).alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their sequence and place in it.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment variable TOKENIZER_DIR.
    """
    return pack(table(spark, tables_dir, "documents"), read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
