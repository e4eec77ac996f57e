import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from geosift.llm.repeats import SuffixFamily, unrepeated_documents, without_repeats


def expected(texts, length):
    """Brute force: count every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return out


def found(df):
    return [tuple(r) for r in df.select("n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()]


def test_made_up_texts_match_brute_force(spark):
    rng = random.Random(5)
    line = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [line(n) for n in (150, 198, 205, 400, 900)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 1000, "ab" * 700, line(300) + "\0" * 250, "\0" * 230]
    for _ in range(60):
        texts.append("".join(rng.choice([*shared, line(rng.randrange(300)), rng.choice(shared)[7:]])
                             for _ in range(rng.randrange(1, 5))))
    texts += [texts[20], texts[20], texts[21]]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)], "doc_id long, text string, size int, row string")
    assert Counter(found(without_repeats(docs))) == Counter(expected(texts, 200))
    # Groups of pieces around the common lines are split by string.
    assert Counter(found(without_repeats(docs, task_strings=500))) == Counter(expected(texts, 200))
    twice = docs.where("doc_id = 2 or doc_id = 30")
    both = [texts[2], texts[30]]
    assert Counter(found(without_repeats(twice.unionByName(twice)))) == Counter(expected(both * 2, 200))
    assert without_repeats(docs.limit(0)).count() == 0


def test_documents_match_brute_force(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    want = dict(zip((r.doc_id for r in rows), expected([r.text for r in rows], 200)))
    assert {r[0]: tuple(r[1:]) for r in unrepeated_documents(spark, tables_dir).collect()} == want


def test_family_marks_repeats_within_and_across_batches():
    rng = np.random.default_rng(0)
    texts = [rng.integers(97, 99, n).astype(np.uint8) for n in (50, 9, 200, 30, 31, 8, 120)]
    family, total = SuffixFamily(8), 0
    for t in texts:
        family.add(t, np.arange(len(t) - 7), total)
        total += len(t) - 7
    strings = [t[i:i + 8].tobytes() for t in texts for i in range(len(t) - 7)]
    counts = Counter(strings)
    assert family.repeated(total).tolist() == [counts[s] > 1 for s in strings]
    sizes = [len(k) for k, _ in family.levels]
    assert all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
