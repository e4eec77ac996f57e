"""What the corpus operators share: tables, folds, byte-level texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.session import checkpoint, ship_package

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the tables of a tables folder; also gets Python workers ready to import this package."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def batches(found: Iterator[dict], schema: pa.Schema, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``rows`` rows from a stream of dicts."""
    held: list[dict] = []
    for row in found:
        held.append(row)
        if len(held) == rows:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def maybe_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` with a boolean ``_maybe``: false if ``column`` is surely not among the values of that column in ``keys``.

    Every task gets the keys as a set of bits, 16 for each key but 128 MB at most, so no row has to be shuffled
    to be told apart.  With more than some 64 million keys, more rows are in doubt without need.
    """
    bits = 1 << min(30, max(20, (16 * keys.count()).bit_length()))
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    bucket, within = F.shiftright(place, 15).alias("_bucket"), place.bitwiseAND(32767)
    held = keys.select(bucket, within.alias("_at")).groupBy("_bucket").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    byte = F.conv(F.hex(F.substr("_bits", F.shiftright(within, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, within.bitwiseAND(7).cast("int")) == 1
    return rows.withColumn("_bucket", bucket).join(F.broadcast(held), "_bucket", "left").withColumn(
        "_maybe", F.coalesce(found, F.lit(False))).drop("_bucket", "_bits")


def row_key(id_col: str, text: Column | str) -> Column:
    """A number that only rows with equal ids and texts share; ids alone may be null or repeat."""
    return F.xxhash64(F.col(id_col), text)


def without_rows(docs: DataFrame, key: Column, decided: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decided`` (row, stays) rejects; all columns stay.

    ``key`` gives the number of each row of ``docs``.  Of the rows with a listed number one is left if ``stays`` is true, and
    none otherwise; rows that are not listed all stay.  Only texts that may be listed are shuffled.
    """
    decided = checkpoint(decided.groupBy(F.col("row").alias("_row")).agg(F.bool_and("stays").alias("_stays")))
    marked = maybe_among(docs.withColumn("_row", key), decided, "_row")
    listed = marked.where("_maybe").join(decided, "_row", "left").where("_stays is null or _stays").withColumn(
        "_copy", F.when(F.col("_stays"), F.lit(-1)).otherwise(F.monotonically_increasing_id())).dropDuplicates(["_row", "_copy"])
    return marked.where("not _maybe").select(docs.columns).unionByName(listed.select(docs.columns))
