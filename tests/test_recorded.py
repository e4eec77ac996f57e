"""Searches replayed against recorded replies; the requests and replies made up here stand for a service."""

import datetime as dt
import json

import duckdb
import pandas as pd
import pytest

from geosift.plans import fetch_log
from tests.jts_oracle import Jts

U = "https://search.invalid/s"
BODY = json.dumps({"limit": 5, "collections": ["c"]})
SEARCHES = "scan_id long, url string, body string"
REPLIES = ("scan_id long, fetch_id long, fetched_at timestamp, method string, request_href string, request_body string, "
           "status int, retry_after_s int, body string")


def replies_to(scan, *answers):
    """(method, url, status, body) in the order in which the service gave them; the log holds every reply twice."""
    rows = [(scan, scan * 100 + i, dt.datetime(2025, 1, 1, 0, i), method, url, BODY if method == "POST" else None, status,
             1 if status == 429 else None, body) for i, (method, url, status, body) in enumerate(answers)]
    return rows + rows[::-1]


def walked(task, replies, cap):
    """Pages of one search followed by hand; None if it is rejected."""
    limit = cap if task["page_size"] is None else min(task["page_size"], cap)
    method, url, pages, seen = "POST", None, [], set()
    while method == "POST" or url:
        if url in seen:
            return None
        seen.add(url)
        answers = [r for r in replies if r["method"] == method and (r["request_href"] == url if method == "GET" else
                   (json.loads(r["request_body"])["limit"], json.loads(r["request_body"])["collections"]) == (limit, [task["collection_id"]]))]
        good = None
        for reply in answers[:3]:
            if reply["status"] not in (429, 500, 502, 503, 504):
                good = reply if reply["status"] == 200 else None
                break
        try:
            pages.append(json.loads(good["body"]))
            nexts = [link["href"] for link in pages[-1].get("links") or [] if link.get("rel") == "next"]
        except (TypeError, ValueError):
            return None
        method, url = "GET", nexts[0] if nexts else None
    return pages


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recorded_searches_match_a_walk_by_hand(spark, tables_dir, size):
    tables_dir = tables_dir.replace("sf0.001", size)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    tasks = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/search_tasks.parquet')").df().to_dict("records")
    log = con.execute(f"SELECT DISTINCT ON (fetch_id) * FROM read_parquet('{tables_dir}/search_replies.parquet')").df()
    log = log.sort_values(["fetched_at", "fetch_id"]).to_dict("records")
    jts, want = Jts(spark), set()
    for task in tasks:
        task["page_size"] = None if pd.isna(task["page_size"]) else int(task["page_size"])
        pages = walked(task, [r for r in log if r["scan_id"] == task["scan_id"]], 5000)
        window = jts.read(task["window_wkt"]) if isinstance(task["window_wkt"], str) else None
        for p, found in enumerate(pages or (), 1):
            for f, feature in enumerate(found["features"], 1):
                if window is not None:
                    at = feature.get("geometry")
                    if not isinstance(at, dict) or at.get("type") != "Point" or len(at.get("coordinates") or ()) < 2:
                        continue
                    if not window.intersects(jts.read("POINT({} {})".format(*at["coordinates"][:2]))):
                        continue
                visits = feature["properties"].get("visits") if isinstance(feature.get("properties"), dict) else None
                whole = visits if isinstance(visits, int) and not isinstance(visits, bool) else None
                want.add((task["scan_id"], p, f, feature.get("id"), whole if not isinstance(visits, float) else "rounded"))
    got = fetch_log.remote_paged_search_replay(spark, tables_dir).collect()
    assert len(got) == len(want) > 0
    rounded = {w[:3] for w in want if w[4] == "rounded"}
    assert {(r.scan_id, r.page_seq, r.feature_seq, r.feature_id, "rounded" if (r.scan_id, r.page_seq, r.feature_seq) in rounded
             else r.visits) for r in got} == want
