"""From raw documents to packed training sequences, one operator per stage.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage
before it kept, and returns those it keeps with their columns; the last one
returns the documents' places in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from geosift.llm.common import table
from geosift.llm.decontamination import without_leaks
from geosift.llm.exact_dedup import without_duplicates
from geosift.llm.packing import pack, read_ranks
from geosift.llm.simhash import without_near_duplicates
from geosift.llm.toxicity import without_toxic
from geosift.session import checkpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, does not reject."""
    return without_toxic(docs, table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts: three-word shingles, fingerprints within two bits."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that give away no item of the benchmark."""
    return without_leaks(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return pack(docs, read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table; what each returns is written, and read again by the next."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, tables_dir))
    return docs
