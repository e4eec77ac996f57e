"""Near duplicates by SimHash, searched with vantage-point trees.

A fingerprint condenses a text's word shingles into 64 bits; similar texts differ
in few of them.  To find all fingerprints within ``max_bits`` of each other, the
space is cut by distance to vantage points: those nearer than a radius go one
way, the rest the other, and those near the boundary go both ways, which by the
triangle inequality keeps every close pair together in some part.  A small tree
deals the fingerprints out to shards; each shard goes on splitting on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm.common import SPACES, row_key, table, utf8, without_rows
from geosift.operators.components import components
from geosift.session import checkpoint

_SPACES = re.compile(SPACES.encode())
#: Fingerprints compared with each other directly; larger sets are split first.
BLOCK = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the shingles' XXH64 (seed 42).

    Words are lower-cased in A-Z only.  A shorter text is one shingle; a text without words gives zero.
    """
    from xxhash import xxh64_intdigest

    text = _SPACES.sub(b" ", text.lower()).strip(b" ")
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(text)]
    ends = ends[shingle_words - 1:] or ends[-1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 16):
        spans = zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])
        hashes = np.array([xxh64_intdigest(text[a:b], 42) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, code) of every row, the fingerprint as a signed 64-bit number; null texts count as empty."""
    def scan(batches):
        for batch in batches:
            codes = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["id", "code"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(scan, "id long, code long")


def split(codes: np.ndarray, at: np.ndarray, max_bits: int) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Cut the codes at positions ``at`` by distance to a vantage point: (vantage, radius, inside, outside).

    Codes within ``max_bits`` inside the boundary are on both sides.  None if that would part too few of them.
    """
    far = np.bitwise_count(codes[at] ^ codes[at[len(at) // 2]])
    radius = int(np.median(far))
    inside, outside = at[far <= radius], at[far.astype(int) > radius - max_bits]
    if max(len(inside), len(outside)) > 0.9 * len(at):
        return None
    return int(codes[at[len(at) // 2]]), radius, inside, outside


def plant(codes: np.ndarray, depth: int, max_bits: int) -> tuple | int:
    """A vantage-point tree over a sample: (vantage, radius, inner tree, outer tree), with numbered shards as leaves."""
    shards = iter(range(1 << 62))

    def grow(at: np.ndarray, depth: int):
        cut = split(codes, at, max_bits) if depth and len(at) >= 16 else None
        return (*cut[:2], grow(cut[2], depth - 1), grow(cut[3], depth - 1)) if cut else next(shards)

    return grow(np.arange(len(codes)), depth)


def deal(tree: tuple | int, codes: np.ndarray, at: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The shards of a tree with the positions of the codes that belong to each."""
    if isinstance(tree, int):
        yield tree, at
    elif len(at):
        far = np.bitwise_count(codes[at] ^ np.uint64(tree[0])).astype(int)
        yield from deal(tree[2], codes, at[far <= tree[1]], max_bits)
        yield from deal(tree[3], codes, at[far > tree[1] - max_bits], max_bits)


def close_links(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected by pairs within ``max_bits``: every code to one it can reach.

    Sets of over BLOCK codes are split further while distances differ.  What cannot be split lies so close
    together that it holds a few thousand codes at most, as only 2081 lie within two bits of any one.
    """
    waiting = [np.arange(len(codes))]
    while waiting:
        at = waiting.pop()
        cut = split(codes, at, max_bits) if len(at) > BLOCK else None
        if cut:
            waiting += cut[2:]
            continue
        root, near = np.arange(len(at)), []
        for a in range(0, len(at), BLOCK):
            rows, others = np.nonzero(np.bitwise_count(codes[at[a:a + BLOCK], None] ^ codes[None, at]) <= max_bits)
            near.append(np.stack([rows + a, others]))
        rows, others = np.concatenate(near, axis=1)
        while True:  # the smallest position reachable
            least = root.copy()
            np.minimum.at(least, rows, root[others])
            if (least == root).all():
                break
            root = least[least]
        linked = np.flatnonzero(root != np.arange(len(at)))
        yield at[linked], at[root[linked]]


def similar_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", shard_codes: int = 4096, sample_codes: int = 1 << 16) -> DataFrame:
    """(id, code, component_id) of every row; a component holds all that chains of close fingerprints connect.

    component_id is the smallest id of the component.  Equal fingerprints are collapsed first, so a large
    group of copies is one code.  The tree that deals out shards is built from about ``sample_codes``
    fingerprints, but every one is dealt out and searched exactly.  Rows with a null id share the component of
    their fingerprint but link nothing themselves; it is null if no other row has that fingerprint.
    """
    prints = checkpoint(fingerprints(docs, shingle_words, id_col, text_col))
    codes = checkpoint(prints.groupBy("code").agg(F.min("id").alias("node")))
    known = codes.where("node is not null")
    total = known.count()
    sample = known.where(F.pmod(F.xxhash64("code"), F.lit(total // sample_codes + 1)) == 0).select("code").toPandas()
    tree = plant(np.sort(sample["code"].to_numpy(np.int64)).view(np.uint64), (total // shard_codes).bit_length(), max_bits)

    def to_shards(batches):
        for batch in batches:
            values, nodes = (batch.column(i).to_numpy() for i in range(2))
            for shard, at in deal(tree, values.view(np.uint64), np.arange(len(values)), max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), shard)), pa.array(values[at]), pa.array(nodes[at])], ["shard", "code", "node"])

    def search(shard: pa.Table) -> pa.Table:
        values, nodes = (shard.column(c).to_numpy() for c in ("code", "node"))
        links = [np.stack([nodes[a], nodes[b]]) for a, b in close_links(values.view(np.uint64), max_bits)]
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *links], axis=1)
        return pa.table({"a": a, "b": b})

    links = known.mapInArrow(to_shards, "shard long, code long, node long").groupBy("shard").applyInArrow(
        search, "a long, b long")
    joined = components(links, "a", "b")
    homes = checkpoint(codes.join(joined, "node", "left").select(
        F.col("code").alias("home"), F.coalesce("component", "node").alias("component_id")))
    return prints.join(homes, prints.code == homes.home).select(F.col("id").alias(id_col), "code", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar texts, one with the smallest id (null last); all columns stay."""
    key = row_key(id_col, text_col)
    rows = checkpoint(docs.select(key.alias("row"), F.col(id_col).alias("id")).groupBy("row").agg(
        F.first("id").alias("id"), F.count("*").alias("times")))
    groups = similar_groups(docs.select(key.alias("row"), text_col), shingle_words, max_bits, "row", text_col)
    members = checkpoint(groups.select("row", "component_id").distinct().join(rows, "row"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", "row"))["row"].alias("first"),
                                                F.sum("times").alias("size")).where("size > 1")
    return without_rows(docs, key, members.join(first, "component_id").select(
        "row", (F.col("row") == F.col("first")).alias("stays")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hex and the smallest document id in its group of near copies."""
    return similar_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2).select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
