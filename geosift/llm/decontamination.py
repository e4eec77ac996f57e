"""Documents that give away test items, found by greedy string tiling.

A document that quotes an item in another order, or with words changed here and
there, still shares long runs of words with it.  Pairs that share a seed (a few
words in a row) are joined; then the longest common run not yet used is marked,
again and again, and the item counts as given away once the marked runs cover
enough of it.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosift.llm.common import row_key, table, utf8, without_rows
from geosift.session import checkpoint

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Size of the set of seeds that every task holds, in bits; each seed sets as many of them as there are shifts.
SET_BITS, SHIFTS = 25, (0, 13, 26, 39)


def word_codes(text: bytes) -> np.ndarray:
    """The words of a UTF-8 text as 32-bit codes, without case (A-Z) and punctuation."""
    return np.fromiter(map(crc32, WORD.findall(text.lower())), np.uint64)


def seeds_of(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` words in a row."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    seeds = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        seeds = (seeds ^ words[i:i + len(seeds)]) * PRIME
        seeds ^= seeds >> np.uint64(29)
    return seeds


def tile(item: np.ndarray, text: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: runs (place in item, place in text, words) common to both, no word used twice.

    The longest run of unused words comes first.  Its length is found by bisection, with Karp-Rabin hashes of
    all runs of a length telling whether any is common.
    """
    used = np.zeros(len(item), bool), np.zeros(len(text), bool)
    powers = np.cumprod(np.full(max(len(item), len(text)) + 1, PRIME))
    sums = [np.concatenate([[np.uint64(0)], np.cumsum((x + np.uint64(1)) * powers[:len(x)])]) for x in (item, text)]

    def runs(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of unused words of a length start, and their hashes."""
        taken = np.concatenate([[0], np.cumsum(used[side])])
        at = np.flatnonzero(taken[length:] == taken[:-length])
        return at, (sums[side][at + length] - sums[side][at]) * powers[len(powers) - 1 - at]

    def common(length: int) -> tuple[np.ndarray, ...]:
        (a, in_item), (b, in_text) = runs(0, length), runs(1, length)
        hits = np.isin(in_item, in_text)
        return a[hits], in_item[hits], b, in_text

    tiles, most = [], min(len(item), len(text))
    while most >= min_words and len(common(min_words)[0]):
        low = min_words
        while low < most:
            middle = (low + most + 1) // 2
            low, most = (middle, most) if len(common(middle)[0]) else (low, middle - 1)
        at_item, hashes, at_text, text_hashes = common(low)
        before = len(tiles)
        for i, h in zip(at_item.tolist(), hashes):
            if used[0][i:i + low].any():
                continue
            for j in at_text[text_hashes == h].tolist():
                if not used[1][j:j + low].any() and (item[i:i + low] == text[j:j + low]).all():
                    used[0][i:i + low] = used[1][j:j + low] = True
                    tiles.append((i, j, low))
                    break
        most = low if len(tiles) > before else low - 1  # less if only hashes were equal
    return tiles


def leaks(docs: DataFrame, items: DataFrame, min_words: int = 5, min_cover: float = 0.8, doc_col: str = "doc_id",
          item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(document id, item id, cover, tiles) of each document that holds at least ``min_cover`` of an item's words.

    Runs of at least ``min_words`` words count; ``tiles`` has their places.  Items with fewer words, and null
    or empty texts, match nothing.  Repeated rows are reported each for itself, null ids as null.

    A document covering an item shares at least ``min_cover / min_words`` of its seeds, so that many less one
    are left out of the search: those that most items share.  Every task tests all seeds of its documents
    against a set of fixed size; only documents with a hit go on, and only then are exact seeds joined.
    """
    spark = docs.sparkSession

    def read_items(batches):
        for batch in batches:
            for n, (item, text) in enumerate(zip(batch.column(0).to_pylist(), utf8(batch.column(1)))):
                words = word_codes(text)
                seeds = seeds_of(words, min_words)
                yield pa.RecordBatch.from_pylist([{"item": item, "item_row": TaskContext.get().partitionId() << 40 | n,
                                                   "item_words": words.astype(np.int64), "seeds": seeds.view(np.int64)}],
                                                 pa.schema([("item", pa.int64()), ("item_row", pa.int64()),
                                                            ("item_words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))]))

    known = checkpoint(items.select(F.col(item_col).cast("long"), text_col).mapInArrow(
        read_items, "item long, item_row long, item_words array<long>, seeds array<long>"))
    seeds = known.select("item_row", F.size("item_words").alias("words"), F.explode("seeds").alias("seed"))
    shared = seeds.groupBy("seed").agg(F.count("*").alias("held"))
    rank = F.row_number().over(Window.partitionBy("item_row").orderBy("held", "seed"))
    spare = F.ceil(F.col("words") * min_cover / min_words - 1e-9) - 1
    seeds = checkpoint(seeds.join(shared, "seed").withColumn("rank", rank).where(
        F.col("rank") <= F.col("words") - min_words + 1 - spare).select("seed", "item_row").distinct())

    slots = F.explode(F.array(*[F.shiftrightunsigned("seed", s).bitwiseAND((1 << SET_BITS) - 1) for s in SHIFTS]))
    held = np.zeros(1 << SET_BITS - 3, np.uint8)
    for part in seeds.select(slots.alias("slot")).groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bits")).toLocalIterator():
        at = (part["bucket"] - 1) * len(part["bits"])
        held[at:at + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    held = spark.sparkContext.broadcast(held)

    def suspects(batches):
        n, mask = TaskContext.get().partitionId() << 40, np.uint64((1 << SET_BITS) - 1)
        schema = pa.schema([("doc", pa.int64()), ("doc_row", pa.int64()), ("doc_words", pa.list_(pa.int64())),
                            ("seeds", pa.list_(pa.int64()))])
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = word_codes(text)
                found = seeds_of(words, min_words)
                for s in SHIFTS:
                    slot = found >> np.uint64(s) & mask
                    found = found[held.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
                n += 1
                if len(found):
                    rows.append({"doc": doc, "doc_row": n, "doc_words": words.astype(np.int64),
                                 "seeds": np.unique(found).view(np.int64)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    doubtful = checkpoint(docs.select(F.col(doc_col).cast("long"), text_col).mapInArrow(
        suspects, "doc long, doc_row long, doc_words array<long>, seeds array<long>"))
    pairs = checkpoint(doubtful.select("doc_row", F.explode("seeds").alias("seed")).join(seeds, "seed").select(
        "doc_row", "item_row").distinct())

    def cover(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                item = np.array(r["item_words"], np.uint64)
                tiles = tile(item, np.array(r["doc_words"], np.uint64), min_words)
                rows.append({"doc": r["doc"], "item": r["item"], "cover": sum(t[2] for t in tiles) / len(item),
                             "tiles": [dict(zip(("item_at", "doc_at", "words"), t)) for t in tiles]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc", pa.int64()), ("item", pa.int64()), ("cover", pa.float64()), ("tiles", pa.list_(pa.struct(
                    [("item_at", pa.int32()), ("doc_at", pa.int32()), ("words", pa.int32())])))]))

    return pairs.join(known.drop("seeds"), "item_row").join(doubtful.drop("seeds"), "doc_row").select(
        "doc", "doc_words", "item", "item_words").mapInArrow(
        cover, "doc long, item long, cover double, tiles array<struct<item_at: int, doc_at: int, words: int>>").where(
        F.col("cover") >= min_cover).withColumnsRenamed({"doc": doc_col, "item": item_col})


def without_leaks(docs: DataFrame, items: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that give away an item, whatever their id; all columns stay."""
    key = row_key(doc_col, text_col)
    found = leaks(docs.select(key.alias("row"), text_col), items, doc_col="row", text_col=text_col)
    return without_rows(docs, key, found.withColumn("stays", F.lit(False)))


def leaking_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that gives away an item of the benchmark, with the item and how much of it is there."""
    return leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
