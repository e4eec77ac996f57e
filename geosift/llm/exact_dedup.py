"""Exact duplicates by progressive refinement.

Texts are equal when they match after every run of white space becomes one
space.  Rows are first told apart by length and a hash of their first
characters; only rows that share both with another row have their full text
hashed.  No text is shuffled to find them: what tells the second scan which rows
are still in doubt is a broadcast set of bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm.common import SPACES, maybe_among, row_key, table, without_rows
from geosift.session import checkpoint


def normalised(text_col: str) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 64,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept, and the ``extra`` columns.

    ``extra`` may use ``_id`` and ``_text``, the normalised text.  Of equal texts the row with the smallest id stays.
    Null and empty texts are equal to each other.  A null id loses to any other; where a group has only
    null ids, or repeats its smallest id, all of those rows are kept.  Other columns are ignored.
    """
    extra = extra or {}
    texts = docs.select(F.col(id_col).alias("_id"), normalised(text_col).alias("_text")).withColumns({
        "_start": F.xxhash64(F.length("_text"), F.substring("_text", 1, prefix_chars))})
    in_doubt = checkpoint(texts.groupBy("_start").count().where("count > 1").select("_start"))
    scanned = checkpoint(maybe_among(texts, in_doubt, "_start").select(
        "_id", F.when(F.col("_maybe"), F.sha2("_text", 256)).alias("_hash"), *[c.alias(name) for name, c in extra.items()]))
    groups = checkpoint(scanned.where("_hash is not null").groupBy("_hash").agg(
        F.min("_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    single = scanned.where("_hash is null").select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *extra)
    grouped = scanned.where("_hash is not null").join(groups, "_hash", "left").select(
        "_id", F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), *extra)
    return single.unionByName(grouped).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *extra)


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each set of equal texts, one with the smallest id; all its columns stay.

    Rows are told apart by id and text, so other texts under a null or repeated id stay.  Of repeated rows one is left.
    """
    rows = duplicate_groups(docs, id_col, text_col, extra={"row": row_key("_id", "_text")}).where("group_size > 1")
    decided = rows.groupBy("row").agg(F.first("kept").alias("stays"), F.count("*").alias("times")).where("not stays or times > 1")
    return without_rows(docs, row_key(id_col, normalised(text_col)), decided)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays in its place, and the SHA-256 of its normalised text."""
    return duplicate_groups(table(spark, tables_dir, "documents"), extra={"text_sha256": F.sha2("_text", 256)})
