"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["admin_areas", "places", "routes", "query_shapes", "feature_pages", "dataset_docs"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(tuple(_norm(v) for v in r) for r in a) == Counter(tuple(_norm(v) for v in r) for r in b)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca = Counter(tuple(_norm(v) for v in r) for r in a)
    cb = Counter(tuple(_norm(v) for v in r) for r in b)
    return f"only spark: {list((ca - cb).elements())[:limit]}; only sql: {list((cb - ca).elements())[:limit]}"
