"""Byte-pair encoding of texts in linear time, and decoding.

A vocabulary of merges assigns every word exactly one series of tokens.  Instead of
replaying the merges, the encoder walks over the word once.  A trie finds the longest
token that starts at each place the walk comes to.  A token may follow
another if no merge would have crossed the border between them, which a table of
token pairs remembers.  Where no token fits, the walk goes back one token and tries a
shorter one; the start of a word has only one valid series of tokens, so a
place that once led nowhere is never entered again.

This is for vocabularies in lower case that drop white space, keep runs of letters whole and
mark the last character of a word.  So words are encoded alone: of the texts that a task gets
together each different word is encoded once, and each worker remembers those it has seen.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable
from string import ascii_letters
from unicodedata import is_normalized

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from tokenizers import Tokenizer

from geosift.llm.common import table
from geosift.session import ship_package

#: Stands for the end of a word inside the automaton; byte-level words never hold it.
END = "\n"
#: Punctuation that stays together after a word; an apostrophe may begin a word of its own.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class Merges:
    """The tokens of a merge vocabulary by id, and which of them may stand side by side."""

    def __init__(self, model: dict):
        suffix, ids = model["end_of_word_suffix"], model["vocab"]
        count = max(ids.values()) + 1
        #: The merge that makes a token, counted from 0 (-1: none), and the two tokens it joins.
        self.rank, self.left, self.right = [-1] * count, [-1] * count, [-1] * count
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            token = ids[left + right]
            if self.rank[token] >= 0:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.rank[token], self.left[token], self.right[token] = rank, ids[left], ids[right]
            self.merged[ids[left], ids[right]] = rank
        by_text = {t[:-len(suffix)] + END if t.endswith(suffix) and t != suffix else t: i for t, i in ids.items()}
        #: Length of each token, and its longest beginning that is a token too (-1: none).
        self.size, self.shorter = [0] * count, [-1] * count
        #: A trie that leads from every beginning of a token to the longest token in it, and the length of the longest.
        self.trie, self.most = ahocorasick.Automaton(ahocorasick.STORE_INTS), max(map(len, by_text))
        for text, token in by_text.items():
            within = -1
            for n in range(1, len(text)):
                within = by_text.get(text[:n], within)
                self.trie.add_word(text[:n], within)
            self.size[token], self.shorter[token] = len(text), within
            self.trie.add_word(text, token)
        #: Whether a token may follow another, by the number left * count + right.
        self.count, self.pairs = count, {}

    def fit(self, left: int, right: int) -> bool:
        """Whether both tokens stay as they are when they stand side by side; adds the answer to the table of pairs.

        Undoes the merges of both, latest first, and looks at the two pieces that touch at each moment: the
        pair must not have a merge that comes before the ones that took the pieces up.  Of equal merges, the
        one further left comes first.
        """
        never = len(self.rank)
        x, y, x_until, y_until, fits = left, right, never, never, True
        while fits:
            merge = self.merged.get((x, y), never)
            fits = merge >= x_until or merge > y_until or merge == never
            x_since, y_since = self.rank[x], self.rank[y]
            if x_since == y_since == -1:
                break
            if y_since >= x_since:
                y, y_until = self.left[y], y_since
            else:
                x, x_until = self.right[x], x_since
        if len(self.pairs) >= 1 << 18:
            self.pairs.clear()
        self.pairs[left * self.count + right] = fits
        return fits

    def longest(self, text: str, at: int) -> int:
        """The longest token that starts at a place of a text (-1: none)."""
        ahead = text[at:at + self.most]
        return self.trie.get(ahead[:self.trie.longest_prefix(ahead)], -1)

    def encode(self, word: str) -> list[int]:
        """The token ids of one word."""
        text, size, shorter, pairs, count = word + END, self.size, self.shorter, self.pairs, self.count
        last = len(text) - 1
        found, before, at, token = [], -1, 0, self.longest(text, 0)
        closed = {last}  # no token begins with the end of the word
        while at <= last:
            if token < 0:
                if not found:
                    raise ValueError(f"the vocabulary has no tokens for {word[:40]!r}")
                closed.add(at)
                token = found.pop()
                before = found[-1] if found else -1
                at -= size[token]
                token = shorter[token]
                continue
            end = at + size[token]
            if end not in closed:
                fits = before < 0 or pairs.get(before * count + token)
                if fits or fits is None and self.fit(before, token):
                    found.append(token)
                    before, at, token = token, end, self.longest(text, end) if end <= last else -1
                    continue
            token = shorter[token]
        return found


class Recent(dict):
    """Results of a function, remembered for what was asked for lately.

    Once there are ``most`` they become the older half, which is replaced in turn.
    """

    def __init__(self, work: Callable, most: int = 1 << 17):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.work(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class Encoder:
    """Token ids of texts.

    Up to ``most`` different words are remembered, in Arrow arrays, which take a fraction of the memory of a dict.
    """

    def __init__(self, vocabulary: bytes, most: int = 1 << 19):
        rules, library = json.loads(vocabulary), Tokenizer.from_buffer(vocabulary)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.letters = Recent(lambda code: self.splitter.pre_tokenize_str(chr(code))[0][0])
        self.walk = Merges(rules["model"]).encode
        self.words = Recent(self.walk, 1 << 16)
        self.most, self.known, self.ids = most, pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def encode(self, text: bytes) -> bytes:
        """The ids of one text, as little-endian 32-bit integers."""
        return array("i", [i for run in text.split() for i in self.encode_run(run.decode())]).tobytes()

    def encode_all(self, texts: pa.Array, rows: int = 2048) -> pa.ListArray:
        """The ids of each text; null counts as empty.  ``rows`` texts at a time are held as words."""
        if len(texts) > rows:
            return pa.concat_arrays([self.encode_all(texts.slice(a, rows)) for a in range(0, len(texts), rows)])
        split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        runs = split.flatten().dictionary_encode()
        # Plain words and the punctuation behind them are looked up apart, other runs whole.
        word = pc.ascii_rtrim(runs.dictionary, MARKS)
        plain = pc.ascii_is_alpha(word)
        word = pc.if_else(plain, pc.ascii_lower(word), runs.dictionary)
        marks = pc.if_else(plain, pc.ascii_ltrim(runs.dictionary, ascii_letters), "")
        both = pa.concat_arrays([word, marks]).dictionary_encode()
        place = self.places(both.dictionary)[both.indices.to_numpy()].reshape(2, -1).T[runs.indices.to_numpy()]
        ids = self.ids.take(pa.array(place.ravel()))
        return pa.ListArray.from_arrays(ids.offsets.take(pc.multiply(split.offsets, 2)), ids.flatten())

    def places(self, words: pa.StringArray) -> np.ndarray:
        """Where ``self.ids`` has the ids of each of these different words; adds those that are new."""
        if len(self.known) > self.most:
            self.known, self.ids = self.known[:0], self.ids[:0]
        found = pc.index_in(words, self.known)
        new = words.filter(found.is_null())
        ids = pa.array([*map(self.encode_run, new.to_pylist())], pa.list_(pa.int32()))
        place = found.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.known) + np.arange(len(new))
        self.known, self.ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.ids, ids])
        return place

    def encode_run(self, text: str) -> list[int]:
        """The ids of characters without white space between them."""
        if text.isascii() and text.isalpha():
            return self.walk(text.lower())
        letters = text.rstrip(MARKS)
        plain = letters.lower()
        if plain.isalpha() and "\u03a3" not in letters and is_normalized("NFC", letters):  # the library has one small sigma
            return [i for word in (plain.translate(self.letters), text[len(letters):]) if word for i in self.words[word]]
        ids: list[int] = []
        for part in self.split.split(text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    ids += self.words[word]
        return ids


class Spellings:
    """All tokens' texts in one row of bytes, and where each begins."""

    def __init__(self, vocabulary: bytes):
        rules = json.loads(vocabulary)
        texts = dict(map(reversed, rules["model"]["vocab"].items())) | {t["id"]: t["content"] for t in rules["added_tokens"]}
        spelled = [texts[i].encode() + b" " if i in texts else b"" for i in range(max(texts) + 1)]
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.cumsum([0, *map(len, spelled)])

    def decode(self, ids: np.ndarray, block: int = 1 << 16) -> bytes:
        """The tokens' texts with a space between them; ids outside the vocabulary are left out."""
        found = []
        for at in range(0, len(ids), block):
            part = ids[at:at + block]
            part = part[(part >= 0) & (part < len(self.offsets) - 1)]
            starts, lengths = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            found.append(self.bytes[shifts + np.arange(len(shifts))].tobytes())
        return b"".join(found)[:-1]


@functools.lru_cache(maxsize=2)
def encoder_of(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


@functools.lru_cache(maxsize=2)
def spellings_of(vocabulary: bytes) -> Spellings:
    return Spellings(vocabulary)


def encode(docs: DataFrame, vocabulary: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in ``ids_col``, an array of integers.

    ``vocabulary`` is the content of a tokenizer's JSON file.  A null, empty or blank text has no tokens.  Special
    tokens that a text spells out become their ids.  Every row is encoded alone: repeated rows and ids stay,
    and all other columns are passed on (one named ``ids_col`` is replaced).
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        found = encoder_of(shared.value).encode_all(texts)
        pa.default_memory_pool().release_unused()  # the workers that decode run beside this one
        return found

    return docs.withColumn(ids_col, ids_of(text_col))


def decode(encoded: DataFrame, vocabulary: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each array of token ids in ``text_col``; a null array gives an empty text."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        spellings, values = spellings_of(shared.value), ids.values.to_numpy(zero_copy_only=False)
        ends = ids.offsets.to_numpy()
        return pa.array([spellings.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()).cast(pa.string())

    return encoded.withColumn(text_col, text_of(F.coalesce(ids_col, F.array().cast("array<int>"))))


@F.arrow_udf(StringType())
def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each array of ids as little-endian 32-bit integers."""
    import hashlib

    values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(ends, ends[1:])])


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text they decode to.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        vocabulary = f.read()
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
