"""Saved search results: a fetch log of paged GeoJSON FeatureCollections.

Each log row is one HTTP fetch of a search ("scan"): a POST for the first page,
then a GET of each page's ``rel: next`` link.  The log holds exact repeats,
failed attempts, truncated bodies, empty pages that still link onward and the
occasional cursor cycle.  This module turns it into pages and features:

* ``page_info`` parses each body once, keeping only what the cursor walk needs
  (readable or not, feature count, next link);
* ``follow_cursors`` rebuilds each scan's page order by following next links;
  it ranks the linked list by pointer doubling, so a scan of any length is
  spread over the cluster instead of walked in one task;
* ``explode_features`` gives one row per feature of a readable page.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosift import session as S
from geosift.functions.typing import MARK, mark_numbers, unmark_numbers

RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

_PAGE_SCHEMA = ("struct<type:string,features:array<struct<type:string>>,"
                "links:array<struct<href:string,rel:string,title:string>>>")
_FEATURES_SCHEMA = "struct<features:array<string>>"
_FEATURE_SCHEMA = "struct<type:string,id:string,geometry:string,properties:string>"


def distinct_fetches(log: DataFrame) -> DataFrame:
    """The log with exact repeats removed (rows equal in fetch_id are copies; copies share their scan)."""
    return log.dropDuplicates(["scan_id", "fetch_id"])


def addressed(log: DataFrame) -> DataFrame:
    """``log`` with ``_at``, the file and the place in it of each row; a table that is not read from files is stored first."""
    at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("_at")
    try:
        return log.select("*", at)
    except AnalysisException:
        return S.checkpoint(log).select("*", at)


def distinct_bodies(log: DataFrame, most: int = 500_000) -> DataFrame:
    """As ``distinct_fetches``, for a log with its bodies: those are not shuffled.

    Repeats are found in the narrow columns and left out by their places in the files.  That list is broadcast;
    with over ``most`` repeats (some 100 MB) the log is shuffled instead.
    """
    rows, fetch = addressed(log), ["scan_id", "fetch_id"]
    first = rows.groupBy(*fetch).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    later = S.checkpoint(rows.select(*fetch, "_at").join(first, fetch).where("_at > _first").select("_at"))
    if later.count() > most:
        return distinct_fetches(log)
    return rows.join(F.broadcast(later), "_at", "left_anti").drop("_at")


def page_info(log: DataFrame) -> DataFrame:
    """Light per-fetch columns: readable, n_features, next_href (bodies are dropped)."""
    page = F.from_json("body", _PAGE_SCHEMA)
    ok = (F.col("status") == 200) & page.isNotNull() & page["features"].isNotNull()
    next_link = F.filter(page["links"], lambda l: l["rel"] == "next")
    return log.select(
        "scan_id", "fetch_id", "collection_id", "method", "request_href", "status", "fetched_at",
        F.coalesce(ok, F.lit(False)).alias("readable"),
        F.when(ok, F.size(page["features"])).cast("int").alias("n_features"),
        F.when(ok, F.get(next_link, 0)["href"]).alias("next_href"))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage in the shared checkpoint folder (survives executor loss)."""
    return S.checkpoint(df)


WALK_SCHEMA = ("scan_id long, page_seq int, fetch_id long, request_href string, n_features int, "
               "readable boolean, stop string")


def _nodes(info: DataFrame) -> DataFrame:
    """One node per (scan, href) with a status-200 fetch: the earliest such fetch, then the smallest id."""
    ok = info.where(F.col("status") == 200)
    order = F.struct("fetched_at", "fetch_id")
    return (ok.groupBy("scan_id", F.col("request_href").alias("href"))
              .agg(F.min_by(F.struct("fetch_id", "method", "readable", "n_features", "next_href"), order)
                   .alias("n"))
              .select("scan_id", "href", "n.*"))


def follow_cursors(info: DataFrame) -> DataFrame:
    """Page order of every scan, from its first request along next links.

    Page 1 is the scan's status-200 POST; page k+1 is the status-200 fetch of
    the href named by page k's next link (the earliest such fetch, then the
    smallest fetch_id).  The walk stops after a page without a next link
    ('end'), before an href with no status-200 fetch ('gap'), after an
    unreadable body ('unreadable'), or before an href already visited
    ('cycle').  Returns scan_id, page_seq, fetch_id, request_href, n_features,
    readable, stop (set on the last page only).

    Pages are ranked by pointer doubling, which spreads a scan of any length
    over the cluster.
    """
    nodes = _nodes(info)
    targets = nodes.select("scan_id", F.col("href").alias("next_href"), F.lit(True).alias("_hit"))
    linked = (nodes.join(targets, ["scan_id", "next_href"], "left")
                   .select("scan_id", "href", "fetch_id", "method", "readable", "n_features", "next_href",
                           F.when(F.col("readable") & F.col("_hit"), F.col("next_href")).alias("ptr")))
    linked = _checkpoint(linked)

    heads = (linked.where(F.col("method") == "POST")
                   .groupBy("scan_id").agg(F.min_by("href", "fetch_id").alias("href"))
                   .select("scan_id", "href", F.lit(0).cast("long").alias("pos")))

    longest = linked.groupBy("scan_id").count().agg(F.max("count")).collect()[0][0] or 0
    if longest == 0:
        return linked.sparkSession.createDataFrame([], WALK_SCHEMA)
    rounds = max(1, math.ceil(math.log2(longest + 1)))

    # jump[k]: the node 2**k steps ahead of each node (null past the end of a walk).
    jumps = [linked.select("scan_id", "href", "ptr")]
    for _ in range(1, rounds):
        prev = jumps[-1]
        ahead = prev.select("scan_id", F.col("href").alias("ptr"), F.col("ptr").alias("ptr2"))
        nxt = (prev.join(ahead, ["scan_id", "ptr"], "left")
                   .select("scan_id", "href", F.col("ptr2").alias("ptr")))
        jumps.append(_checkpoint(nxt))

    # Expand the walk from each head: positions 0 .. 2**rounds - 1 where the walk lasts.
    walk = heads
    for k in reversed(range(rounds)):
        step = (walk.join(jumps[k].where(F.col("ptr").isNotNull()), ["scan_id", "href"])
                    .select("scan_id", F.col("ptr").alias("href"), (F.col("pos") + (2 ** k)).alias("pos")))
        walk = _checkpoint(walk.unionByName(step))

    first = walk.groupBy("scan_id", "href").agg(F.min("pos").alias("first"))
    cut = (walk.join(first, ["scan_id", "href"]).where(F.col("pos") > F.col("first"))
               .groupBy("scan_id").agg(F.min("pos").alias("cut")))
    kept = (walk.join(cut, "scan_id", "left")
                .where(F.col("cut").isNull() | (F.col("pos") < F.col("cut"))))
    last = kept.groupBy("scan_id").agg(F.max("pos").alias("last"))
    rows = (kept.join(last, "scan_id").join(linked, ["scan_id", "href"]))
    stop = (F.when(F.col("pos") != F.col("last"), F.lit(None).cast("string"))
             .when(F.col("cut").isNotNull(), F.lit("cycle"))
             .when(~F.col("readable"), F.lit("unreadable"))
             .when(F.col("next_href").isNull(), F.lit("end"))
             .otherwise(F.lit("gap")))
    return rows.select("scan_id", (F.col("pos") + 1).cast("int").alias("page_seq"), "fetch_id",
                       F.col("href").alias("request_href"), "n_features", "readable", stop.alias("stop"))


def scan_outcomes(info: DataFrame, walk: DataFrame) -> DataFrame:
    """Per scan: outcome ('cycle', 'failed', 'unreadable', 'complete') from the walk's stop."""
    stops = walk.where(F.col("stop").isNotNull()).select("scan_id", "stop")
    scans = info.select("scan_id").distinct()
    outcome = (F.when(F.col("stop") == "cycle", "cycle")
                .when(F.col("stop") == "unreadable", "unreadable")
                .when(F.col("stop") == "end", "complete")
                .otherwise("failed"))
    return scans.join(stops, "scan_id", "left").select("scan_id", outcome.alias("outcome"))


def scan_audit(log: DataFrame) -> DataFrame:
    """One row per scan: outcome, pages, features, empty pages, failed attempts, retries, repeats."""
    log = log.select("scan_id", "fetch_id", "collection_id", "method", "request_href", "status",
                     "fetched_at", "body")
    info = distinct_fetches(page_info(log))
    info = _checkpoint(info)
    walk = follow_cursors(info)
    outcomes = scan_outcomes(info, walk)
    reached = (walk.where(F.col("readable"))
                   .groupBy("scan_id")
                   .agg(F.count("*").cast("int").alias("pages"),
                        F.sum("n_features").cast("long").alias("features"),
                        F.sum(F.when(F.col("n_features") == 0, 1).otherwise(0)).cast("int").alias("empty_pages")))
    attempts = (info.groupBy("scan_id")
                    .agg(F.first("collection_id").alias("collection_id"),
                         F.count_distinct(F.when(F.col("status") != 200, F.col("fetch_id"))).cast("int")
                          .alias("failed_attempts"),
                         F.count_distinct(F.when(F.col("status") == 429, F.col("fetch_id"))).cast("int")
                          .alias("retry_waits")))
    repeats = (log.groupBy("scan_id")
                  .agg((F.count("*") - F.count_distinct("fetch_id")).cast("int").alias("repeated_rows")))
    return (attempts.join(outcomes, "scan_id").join(reached, "scan_id", "left").join(repeats, "scan_id")
                    .select("scan_id", "collection_id", "outcome",
                            F.coalesce("pages", F.lit(0)).alias("pages"),
                            F.coalesce("features", F.lit(0).cast("long")).alias("features"),
                            F.coalesce("empty_pages", F.lit(0)).alias("empty_pages"),
                            "failed_attempts", "retry_waits", "repeated_rows"))


def explode_features(log: DataFrame) -> DataFrame:
    """One row per feature of each readable status-200 page (repeats of a fetch once).

    Columns: fetch_id, scan_id, fetched_at, dataset_id, collection_id, feature_seq
    (1-based), feature_id, geometry_json, properties_json.  Numbers stay as the body has them.
    """
    pages = distinct_bodies(log.where(F.col("status") == 200))
    features = F.from_json(mark_numbers(F.col("body")), _FEATURES_SCHEMA)["features"]
    exploded = pages.select("fetch_id", "scan_id", "fetched_at", "dataset_id", "collection_id",
                            F.posexplode(features).alias("pos", "feature"))
    f = F.from_json("feature", _FEATURE_SCHEMA)
    return exploded.select("fetch_id", "scan_id", "fetched_at", "dataset_id", "collection_id",
                           (F.col("pos") + 1).cast("int").alias("feature_seq"),
                           F.replace(f["id"], F.lit(MARK)).alias("feature_id"),
                           unmark_numbers(f["geometry"]).alias("geometry_json"),
                           unmark_numbers(f["properties"]).alias("properties_json"))
