import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from geosift.llm.subwords import Encoder, Spellings, decode, encode, encoded_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    with open(path, "rb") as f:
        return f.read()


def check(vocabulary, texts):
    encoder, spellings, library = Encoder(vocabulary), Spellings(vocabulary), Tokenizer.from_buffer(vocabulary)
    for text in texts:
        ids = np.frombuffer(encoder.encode(text.encode()), "<i4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert spellings.decode(ids).decode() == library.decode(ids.tolist(), skip_special_tokens=False)


def test_random_words_have_the_ids_of_the_library(vocabulary):
    rng = random.Random(5)
    few = ["ab", "aeinrst", "lo", "-=.", "hae '", "aéßΣσİñ", "日本語の中", "!?</w>", "thein g"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for letters in few for _ in range(1500)]
    check(vocabulary, texts)


def test_odd_texts_have_the_ids_of_the_library(vocabulary):
    check(vocabulary, ["", " \n", "a" * 30_000, "=-" * 20_000, "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|>", "\x1c\x00\x85 z",
                       "I'll we've 'S 12345 ½ ①", "é ́a", "🙂👩‍👩‍👧", "ΑΣ ΑΣΑ", "</w>", "a</w> b", "İa ıB, Σ Ǆ e\u0301, \u212b. l'été d's... ²a", " " * 100_000 + "a"])


def test_texts_together_have_the_ids_of_each(vocabulary):
    texts = ["The cat.", None, "", " \n", "the CAT's <|endoftext|>. J\u030c j\u030c", "x<|endoftext|>, cat...  '", "\x1cthe \x85 É. é"] * 3
    library = Tokenizer.from_buffer(vocabulary)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for most, rows in ((1 << 20, 100), (3, 2)):
        encoder = Encoder(vocabulary, most)
        assert [encoder.encode_all(pa.array(texts), rows).to_pylist() for _ in range(2)] == [want, want]
        assert encoder.encode_all(pa.array(texts).slice(4, 3), rows).to_pylist() == want[4:7]
    assert encoder.encode_all(pa.array([], pa.string())).to_pylist() == []


def test_each_different_word_is_encoded_once(vocabulary):
    encoder, asked = Encoder(vocabulary), []
    walk = encoder.walk
    encoder.walk = lambda word: asked.append(word) or walk(word)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in letters][:300_000]
    for text in (" ".join(words), ". ".join(words).title()):
        encoder.encode_all(pa.array([text]))
    assert sorted(asked) == words


def test_rows_keep_their_columns_and_round_trip(spark, vocabulary):
    rows = [(1, None, 7), (1, "The same", 7), (1, "The same", 7), (None, "", 7), (2, "word " * 50_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int")
    out = decode(encode(docs, vocabulary), vocabulary)
    assert out.columns == ["doc_id", "text", "words", "ids", "decoded"]
    library = Tokenizer.from_buffer(vocabulary)
    found = sorted((r.text or "", r.ids, r.decoded) for r in out.collect())
    assert found == sorted((t or "", ids := library.encode(t or "", add_special_tokens=False).ids, library.decode(ids))
                           for _, t, _ in rows)
    assert encode(docs.limit(0), vocabulary).count() == 0
    odd = spark.createDataFrame([([5, 999_999, -1, 6],), (None,)], "ids array<int>")
    assert [r.decoded for r in decode(odd, vocabulary).collect()] == [library.decode([5, 6]), ""]


def test_documents_match_the_library(spark, tables_dir, path):
    library = Tokenizer.from_file(path)
    texts = dict(map(tuple, spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()))
    out = encoded_documents(spark, tables_dir).collect()
    assert len(out) == len(texts)
    for r in out:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
