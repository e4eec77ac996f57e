import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from geosift.operators.components import components
from geosift.llm.simhash import close_links, deal, plant, similar_groups, similar_documents


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes):
    """codes: id -> fingerprint; the smallest id reachable over pairs that differ in at most two bits."""
    ids, home = sorted(codes), {}
    for i in ids:
        if i in home:
            continue
        waiting = [i]
        home[i] = i
        while waiting:
            a = waiting.pop()
            for b in ids:
                if b not in home and (codes[a] ^ codes[b]).bit_count() <= 2:
                    home[b] = i
                    waiting.append(b)
    return home


def test_fingerprints_and_groups_match_brute_force(spark, tables_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()))
    codes = {i: plain_fingerprint(t) for i, t in texts.items()}
    out = similar_documents(spark, tables_dir).collect()
    assert {r.doc_id: r.fingerprint for r in out} == {i: f"{c:016x}" for i, c in codes.items()}
    assert {r.doc_id: r.component_id for r in out} == plain_groups(codes)


def test_odd_rows(spark):
    texts = [None, "", " \n", "One", "one two", "ÄB c d", "a b c d", "A  B\tC D", "w " * 70_000]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, code int, node int")
    docs = docs.unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    out = similar_groups(docs).collect()
    codes = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.code % 2**64, r.component_id) for r in out if r.doc_id is not None} == {
        i: (codes[i], c) for i, c in plain_groups(codes).items()}
    assert [r.component_id for r in out if r.doc_id is None] == [3]
    assert similar_groups(docs.limit(0)).count() == 0


def clustered_codes(seed, n):
    rng = random.Random(seed)
    codes = {rng.getrandbits(64) for _ in range(n)}
    for c in list(codes)[: n // 10]:
        for _ in range(rng.choice([1, 3, 60])):
            c ^= 1 << rng.randrange(64)
            codes.add(c)
    return np.array(sorted(codes), np.uint64)


def test_shards_keep_every_close_pair_and_links_join_what_brute_force_joins():
    codes = clustered_codes(1, 3000)
    pairs = np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes[None]) <= 2, 1))
    shards = list(deal(plant(codes[::3], 5, 2), codes, np.arange(len(codes)), 2))
    assert len(shards) > 8
    inside = [set(at.tolist()) for _, at in shards]
    assert all(any(a in s and b in s for s in inside) for a, b in pairs.tolist())
    want = plain_groups(dict(enumerate(codes.tolist())))
    home = list(range(len(codes)))
    def top(i):
        while home[i] != i:
            i = home[i]
        return i
    for a, b in close_links(codes, 2):
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = top(x), top(y)
            home[max(x, y)] = min(x, y)
    assert {i: top(i) for i in range(len(codes))} == want


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    links += [(5, 5), (None, 3), (300, 301), (301, 300)]
    out = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert out == ({i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in (200, 201, 202)}
                   | {300: 300, 301: 300})
