"""Merging version histories into current tables.

A history holds several versions of each key plus exact repeats.  The current
table keeps, per key, the version with the greatest ordering value.  The merge
is an aggregate (``max_by``) so Spark combines versions map-side before the
shuffle; repeats and re-runs cannot change the answer because the winner is a
pure function of the set of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_key(order_cols: Sequence[str]) -> Column:
    if len(order_cols) == 1:
        return F.col(order_cols[0])
    return F.struct(*[F.col(c) for c in order_cols])


def latest_by_key(df: DataFrame, key: str | Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (compared in order).

    Rows tied on the key and every ordering column are treated as copies.  Keys
    that are null are kept as one group, like SQL ``GROUP BY``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), _order_key(order_cols))
    return (df.groupBy(*keys).agg(winner.alias("_row"))
              .select(*[F.col("_row")[c].alias(c) for c in cols]))


def upsert_latest(current: DataFrame | None, updates: DataFrame, key: str | Sequence[str],
                  order_cols: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``current``: the later version of each key wins.

    An update older than the stored row never replaces it, and replaying the
    same updates gives the same table.
    """
    merged = updates if current is None else current.unionByName(updates.select(*current.columns))
    return latest_by_key(merged, key, order_cols)


def latest_areas_of(areas: DataFrame) -> DataFrame:
    """Current administrative areas: the latest ``updated_at`` per ``area_id``."""
    return latest_by_key(areas, "area_id", ["updated_at"])


def latest_places_of(places: DataFrame) -> DataFrame:
    """Current places: the greatest ``observed_at`` (then ``ingested_at``) per ``place_id``."""
    return latest_by_key(places, "place_id", ["observed_at", "ingested_at"])
