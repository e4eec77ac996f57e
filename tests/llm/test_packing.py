import bisect
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from geosift.llm.packing import encoder, pack, packed_documents, plan_runs, read_ranks


def places(runs):
    for length, a, b, first, offset, each in runs:
        for r in range(a, b + 1):
            yield length, r, first + (r - a) // each, offset + (r - a) % each * length


def check_gapless(rows, capacity):
    """rows: (sequence, offset, length)"""
    inside = defaultdict(list)
    for sequence, offset, length in rows:
        inside[sequence].append((offset, length))
    for spans in inside.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    return len(inside)


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, n)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        bisect.insort(gaps, gap - n)
    return len(gaps)


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once_and_packs_tightly(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 7, rng.randint(1, 1024), rng.randint(300, 600)]) for _ in range(3000)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    found = list(places(plan_runs(counts, 1024)))
    assert sorted((n, r) for n, r, *_ in found) == sorted((n, r) for n, c in counts.items() for r in range(c))
    used = check_gapless([(s, o, n) for n, _, s, o in found], 1024)
    assert used <= best_fit_decreasing(lengths, 1024)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def check_documents(out, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc = defaultdict(list)
    for r in out:
        by_doc[r.doc_id].append(r)
    assert by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = np.array(ids_of(tokenizer, text), "<u4"), 0
        for k, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 1024)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    check_gapless([(r.sequence_id, r.offset, r.length) for r in out], 1024)


def test_odd_texts_round_trip(spark):
    texts = dict(enumerate([None, "", "a<|endoftext|>b", "x " * 40_000, "tab\tand\n\n  spaces ", "日本 ñ 🙂", "dog", "dog"]))
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in texts.items()], "doc_id long, text string, length int, rank int")
    ranks = read_ranks(os.environ["TOKENIZER_DIR"])
    check_documents(pack(docs, ranks).collect(), texts)
    assert pack(docs.limit(0), ranks).count() == 0


def test_documents_round_trip(spark, tables_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()))
    check_documents(packed_documents(spark, tables_dir).collect(), texts)


def test_very_long_white_space_has_the_ids_of_the_library():
    encode = encoder(read_ranks(os.environ["TOKENIZER_DIR"]))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for space in [" " * 2_000_000, "\n" * 2_000_000, "\t" * 2_000_000, " \n　\t" * 30_000]:
        for text in [space, f"a{space}b c", f"{space}<|endoftext|>{space}, {space}1"]:
            assert encode(text) == library.encode(text, add_special_tokens=False).ids
