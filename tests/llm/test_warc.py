import hashlib

from geosift.llm.warc import archived_pages, read_archives, write_archives
from geosift.session import job_dir


def expected(pages, min_bytes=1000):
    groups = {}
    for i, _, html in pages:
        groups.setdefault(html or "", []).append(i)
    out = {}
    for i, _, html in pages:
        data = (html or "").encode()
        best = max(groups[html or ""])
        repeat = len(data) >= min_bytes and i != best
        out[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if repeat else "response", best if repeat else None)
    return out


def found(df):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()}


def test_archives_round_trip(spark):
    long = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    pages = [(1, "http://a/x y\n", long), (2, None, long), (3, "http://b", long), (4, "", None), (5, "u", ""),
             (6, "u", "short"), (7, "u", "short"), (8, "u", "z" * 999), (9, "u", "z" * 999), (10, "u", "z\0" * 600_000)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string")
    path = job_dir(spark, "test-archives")
    write_archives(df, path, "2025-01-01T00:00:00Z", records_per_file=2)
    out = read_archives(spark, path)
    assert found(out) == expected(pages)
    payloads = {r.page_id: r.payload for r in out.collect()}
    assert all(payloads[i] == (None if i in (1, 2) else html or "") for i, _, html in pages)
    assert {r.url for r in out.where("page_id < 3").collect()} == {"http://a/x%20y%20", None}


def test_empty_table_and_null_ids(spark):
    df = spark.createDataFrame([(None, "u", "q" * 2000), (None, "u", "q" * 2000)], "page_id long, url string, html string")
    for rows, n in ((df, 2), (df.limit(0), 0)):
        path = job_dir(spark, "test-archives")
        write_archives(rows, path, "2025-01-01T00:00:00Z")
        out = read_archives(spark, path).collect()
        assert len(out) == n and all(r.record_type == "response" and r.page_id is None for r in out)


def test_every_payload_under_a_repeated_id_is_written(spark):
    a, b = "a" * 2000, "b" * 2000
    df = spark.createDataFrame([(1, "u", a), (5, "u", a), (5, "u", b), (9, "u", b)], "page_id long, url string, html string")
    path = job_dir(spark, "test-archives")
    write_archives(df, path, "2025-01-01T00:00:00Z")
    out = {(r.page_id, r.payload, r.refers_to) for r in read_archives(spark, path).collect()}
    assert out == {(1, None, 5), (5, a, None), (5, None, 9), (9, b, None)}


def test_pages_match_plain_grouping(spark, tables_dir_small):
    rows = list(map(tuple, spark.read.parquet(f"{tables_dir_small}/pages.parquet").select("page_id", "url", "html").collect()))
    assert found(archived_pages(spark, tables_dir_small)) == expected(rows)
