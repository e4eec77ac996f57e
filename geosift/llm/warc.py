"""Deduplicated web archives: repeated payloads become revisit records.

Only headers (id, size, digest) are grouped to find repeats; the payloads are
written once, straight from the scan.  Spark's text writer makes the files: a
record is a header block and a payload, and the blank lines that end a WARC
record are the writer's line separator.  So archives are written to any file
system Spark knows, and a lost executor leaves no half-written file.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm.common import batches, table
from geosift.session import checkpoint, delete_at_exit, job_dir

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.string())])


def revisits(headers: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """(page_id, payload_digest, refers_to) of the records whose payload another record holds.

    ``headers`` has page_id, payload_bytes and payload_digest.  Of equal payloads of at least ``min_bytes``
    the record with the largest id stays a response.  Records without an id are never revisits or responses
    to refer to.
    """
    headers = headers.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull())
    originals = checkpoint(headers.groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    return headers.join(originals, "payload_digest").where("page_id != refers_to").select(
        "page_id", "payload_digest", "refers_to")


def record(fields: dict[str, Column | str], block: Column) -> Column:
    """One WARC record without its end: the fields that are not null, the length, and the block."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value)
             for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 1000, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", records_per_file: int = 2000) -> None:
    """Write a record per page into WARC files under ``path``, a new folder.

    A response holds an HTTP header and the payload; a revisit only the HTTP header of the full payload and
    the id of the response.  Null payloads are empty, a null URL leaves its field out, and white space or
    control characters in a URL are written as %20.  Rows that repeat an id and a payload count as one record's
    copies: all are responses if the id is the largest.  Other payloads under the same id are records of their own.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload")).withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1(F.col("payload").cast("binary"))})
    repeats = checkpoint(revisits(checkpoint(rows.drop("payload", "url")), min_bytes).distinct())
    rows = rows.join(repeats, ["page_id", "payload_digest"], "left")
    repeat = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    text = record({
        "WARC-Type": F.when(repeat, "revisit").otherwise("response"),
        "WARC-Record-ID": page("page_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "WARC-Refers-To": F.when(repeat, page("refers_to")),
        "WARC-Profile": F.when(repeat, PROFILE),
        "Content-Type": "application/http; msgtype=response",
    }, F.concat(http, F.when(repeat, "").otherwise(F.col("payload"))))
    rows.select(text.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of a WARC file, found by their lengths; the payload of a response must match its digest."""
    at = 0
    while at < len(data):
        start = data.index(END.encode(), at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:start - 4].decode().split("\r\n")[1:])
        block = data[start:start + int(fields["Content-Length"])]
        http, _, payload = block.partition(END.encode())
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
        number = lambda name: int(m[1]) if (m := re.search(r"page:(-?\d+)>", fields.get(name, ""))) else None
        yield {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
               "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
               "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
               "payload": payload.decode() if fields["WARC-Type"] == "response" else None}
        at = start + len(block) + 4


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``; ``payload`` is null for revisits, or left out."""
    schema = FIELDS if payloads else FIELDS.remove(FIELDS.get_field_index("payload"))
    ddl = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def parse(files):
        for batch in files:
            for data in batch.column(0):
                found = parse_records(data.as_py())
                yield from batches(found if payloads else ({k: r[k] for k in schema.names} for r in found), schema, 256)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(
        parse, ddl + ", payload string" * payloads)


def archived_pages(spark: SparkSession, tables_dir: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write every page into deduplicated archives in the shared folder and list the records read back from them."""
    path = job_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), path, date)
    delete_at_exit(spark, path)
    return read_archives(spark, path, payloads=False)
