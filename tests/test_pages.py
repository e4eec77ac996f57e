"""Cursor walks, scan audits and feature loads against a plain sequential walk."""

import json
import math

from pyspark.sql import functions as F

from geosift.plans import fetch_log
from geosift.sources import pages, tables

LOG_SCHEMA = ("fetch_id long, scan_id long, project_id string, dataset_id string, collection_id string, "
              "method string, request_href string, request_body string, status int, retry_after_s int, "
              "fetched_at timestamp, body string")


def _sequential_walk(rows):
    """Sequential walk of one scan, written plainly for comparison."""
    ok = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["fetch_id"])):
        if r["status"] == 200 and r["request_href"] not in ok:
            ok[r["request_href"]] = r
    posts = [r for r in rows if r["method"] == "POST" and r["status"] == 200]
    if not posts:
        return []
    href = min(posts, key=lambda r: r["fetch_id"])["request_href"]
    out, seen = [], set()
    while True:
        r = ok[href]
        seen.add(href)
        try:
            page = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            page = None
        readable = isinstance(page, dict) and isinstance(page.get("features"), list)
        if not readable:
            out.append((r["fetch_id"], None, "unreadable"))
            return out
        links = page.get("links") or []
        nxt = next((l.get("href") for l in links if isinstance(l, dict) and l.get("rel") == "next"), None)
        n = len(page["features"])
        if nxt is None:
            out.append((r["fetch_id"], n, "end"))
            return out
        if nxt not in ok:
            out.append((r["fetch_id"], n, "gap"))
            return out
        if nxt in seen:
            out.append((r["fetch_id"], n, "cycle"))
            return out
        out.append((r["fetch_id"], n, None))
        href = nxt


def test_walk_matches_sequential_walk(spark, tables_dir_small):
    log = tables.feature_pages(spark, tables_dir_small).collect()
    by_scan = {}
    for r in log:
        by_scan.setdefault(r["scan_id"], []).append(r)
    want = {}
    for scan, rows in by_scan.items():
        for seq, (fid, n, stop) in enumerate(_sequential_walk(rows), start=1):
            want[(scan, seq)] = (fid, n, stop)
    got = {(r.scan_id, r.page_seq): (r.fetch_id, r.n_features, r.stop)
           for r in fetch_log.follow_page_cursors(spark, tables_dir_small).collect()}
    assert got == want


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _fc(n, nxt=None):
    feats = [{"type": "Feature", "id": str(i), "geometry": None, "properties": {}} for i in range(n)]
    body = {"type": "FeatureCollection", "features": feats}
    if nxt:
        body["links"] = [{"rel": "next", "href": nxt}]
    return json.dumps(body)


def test_long_scan_cycle_gap_and_repeats(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    rows = []
    # made-up scan 1: 40 pages in a chain, every page logged twice (exact repeats)
    for k in range(40):
        nxt = f"u{k + 1}" if k < 39 else None
        r = (k, 1, "p", "d", "c", "POST" if k == 0 else "GET", "s" if k == 0 else f"u{k}", None, 200, None,
             t0 + dt.timedelta(seconds=k), _fc(2, nxt))
        rows += [r, r]
    # made-up scan 2: a cycle back to its second page
    rows += [(100, 2, "p", "d", "c", "POST", "s2", None, 200, None, t0, _fc(1, "v1")),
             (101, 2, "p", "d", "c", "GET", "v1", None, 200, None, t0 + dt.timedelta(seconds=1), _fc(1, "v2")),
             (102, 2, "p", "d", "c", "GET", "v2", None, 200, None, t0 + dt.timedelta(seconds=2), _fc(1, "v1"))]
    # made-up scan 3: a failed page never retried successfully
    rows += [(200, 3, "p", "d", "c", "POST", "s3", None, 200, None, t0, _fc(1, "w1")),
             (201, 3, "p", "d", "c", "GET", "w1", None, 503, None, t0 + dt.timedelta(seconds=1), None)]
    log = _log(spark, rows)
    info = pages.distinct_fetches(pages.page_info(log))
    walk = {(r.scan_id, r.page_seq): (r.fetch_id, r.stop) for r in pages.follow_cursors(info).collect()}
    assert len([k for k in walk if k[0] == 1]) == 40
    assert walk[(1, 40)] == (39, "end") and walk[(1, 17)] == (16, None)
    assert walk[(2, 3)] == (102, "cycle") and (2, 4) not in walk
    assert walk[(3, 1)] == (200, "gap")
    audit = {r.scan_id: r for r in pages.scan_audit(log).collect()}
    assert audit[1].outcome == "complete" and audit[1].pages == 40 and audit[1].repeated_rows == 40
    assert audit[2].outcome == "cycle" and audit[3].outcome == "failed" and audit[3].failed_attempts == 1


def test_load_collection_keeps_only_accepted_scans(spark, tables_dir_small):
    audit = {r.scan_id: r.outcome for r in fetch_log.scan_audit(spark, tables_dir_small).collect()}
    loaded = fetch_log.load_collection(spark, tables_dir_small)
    scans = {r.scan_id for r in loaded.select("scan_id").distinct().collect()}
    log = tables.feature_pages(spark, tables_dir_small)
    admin = {r.scan_id for r in log.where(F.col("collection_id") == "admin-units").select("scan_id").distinct().collect()}
    assert scans == {s for s in admin if audit[s] == "complete"}
    counts = {r.scan_id: r["count"] for r in loaded.groupBy("scan_id").count().collect()}
    features = {r.scan_id: r.features for r in fetch_log.scan_audit(spark, tables_dir_small).collect()}
    assert all(counts[s] == features[s] for s in scans)


def exchanged(df):
    """Columns of every shuffle in the plan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line], plan


def test_page_bodies_are_not_shuffled(spark, tables_dir):
    log = tables.feature_pages(spark, tables_dir)
    shuffles, plan = exchanged(pages.explode_features(log))
    assert not shuffles and "BroadcastExchange" in plan


def test_features_of_repeated_pages_come_once(spark, tables_dir):
    log = tables.feature_pages(spark, tables_dir)
    want = pages.explode_features(log).count()
    bodies = {r.fetch_id: r.body for r in log.where("status = 200").select("fetch_id", "body").collect()}
    readable = [json.loads(b) for b in bodies.values() if b and _is_json(b)]
    assert want == sum(len(p["features"]) for p in readable if isinstance(p, dict) and isinstance(p.get("features"), list))
    stored = spark.createDataFrame(log.collect() * 2, log.schema)  # not read from files
    assert pages.explode_features(stored).count() == want
    assert pages.distinct_bodies(log, most=0).count() == log.select("fetch_id").distinct().count()


def _is_json(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def _plain_features(log):
    """(fetch_id, place in the page, feature) of every readable page, read plainly; numbers are (text,) tuples."""
    number = lambda text: (text,)
    for r in {r.fetch_id: r for r in log.where("status = 200").collect()}.values():
        try:
            page = json.loads(r.body or "", parse_float=number, parse_int=number)
        except ValueError:
            continue
        for i, feature in enumerate(page.get("features") or [], start=1):
            yield r, i, feature


def test_features_and_their_texts_match_plain_reading(spark, tables_dir):
    log = tables.feature_pages(spark, tables_dir)
    want = {(r.fetch_id, i): (f["id"], f.get("geometry"), f.get("properties")) for r, i, f in _plain_features(log)}
    number = lambda text: (text,)
    read = lambda text: None if text is None else json.loads(text, parse_float=number, parse_int=number)
    got = pages.explode_features(log).collect()
    assert got and len(got) == len(want)
    assert {(r.fetch_id, r.feature_seq): (r.feature_id, read(r.geometry_json), read(r.properties_json)) for r in got} == want


def test_string_values_match_plain_reading(spark, tables_dir):
    log = tables.feature_pages(spark, tables_dir)
    declared = {}
    for d in tables.dataset_docs(spark, tables_dir).orderBy("fetched_at").collect():
        for collection, fields in json.loads(d.doc)["fields"].items():
            for name, f in fields.items():
                declared[d.dataset_id, collection, name] = f["type"] == "string" and f.get("format") != "date-time"
    want = {}
    for r, i, f in _plain_features(log):
        for name, value in (f.get("properties") or {}).items():
            if declared.get((r.dataset_id, r.collection_id, name)):
                want[r.fetch_id, i, name] = value if isinstance(value, str) else value[0] if isinstance(value, tuple) else None
    got = fetch_log.type_string_values(spark, tables_dir).collect()
    assert got and {(r.fetch_id, r.feature_seq, r.property): r.value for r in got} == want


def _plain_typed(value, kind):
    """One property value typed by its declared kind; numbers are (text,) tuples."""
    if kind == "verified":
        return value if isinstance(value, bool) else None
    number = float(value[0]) if isinstance(value, tuple) else None
    if kind == "rating" or number is None:
        return number
    whole = math.floor(number + 0.5)
    return whole if -2 ** 31 <= whole < 2 ** 31 else None


def test_aligned_and_filtered_properties_match_plain_reading(spark, tables_dir):
    want, scans = {}, {}
    for r, i, f in _plain_features(tables.feature_pages(spark, tables_dir).where("collection_id = 'poi'")):
        values = f.get("properties") or {}
        want[r.fetch_id, i] = tuple(_plain_typed(values.get(k), k) for k in ("visits", "verified", "rating"))
        scans.setdefault(r.scan_id, []).append((f["id"], *want[r.fetch_id, i][:2]))
    got = fetch_log.align_properties(spark, tables_dir).collect()
    assert got and {(r.fetch_id, r.feature_seq): (r.visits, r.verified, r.rating) for r in got} == want

    complete = {r.scan_id for r in fetch_log.scan_audit(spark, tables_dir).where("outcome = 'complete'").collect()}
    kept = sorted((s, *v) for s, found in scans.items() if s in complete for v in found if (v[1] or 0) >= 100 and v[2])
    loaded = fetch_log.attribute_filtered_load(spark, tables_dir).collect()
    assert kept and sorted((r.scan_id, r.feature_id, r.visits, r.verified) for r in loaded) == kept
