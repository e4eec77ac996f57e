"""Attribute filters over the place table.

Each job keeps the place rows (repeats included) for which one predicate is
true under SQL three-valued logic, and projects the columns the predicate
reads.  The predicate is a plain ``where`` on the scan, so Catalyst pushes it
into the Parquet reader and prunes every column that is not selected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geosift.operators import filters as P
from geosift.sources import tables

HOT_AREA_ID = 10027


def _filtered(spark: SparkSession, tables_dir: str, predicate: P.Predicate, cols: list[str]) -> DataFrame:
    df = tables.places(spark, tables_dir)
    return P.apply(df, predicate).select(*cols)


def filter_eq(spark, tables_dir):
    """Places whose category is exactly 'cafe' (case and spacing matter)."""
    return _filtered(spark, tables_dir, P.Eq("category", "cafe"), ["place_id", "observed_at", "category"])


def filter_eq_null_safe(spark, tables_dir):
    """Places whose area is not null-safe equal to the busiest area; null areas are kept."""
    pred = P.Not(P.EqNullSafe("area_id", HOT_AREA_ID))
    return _filtered(spark, tables_dir, pred, ["place_id", "observed_at", "area_id"])


def filter_gt(spark, tables_dir):
    """Places with more than 100 visits."""
    return _filtered(spark, tables_dir, P.Gt("visits", 100), ["place_id", "observed_at", "visits"])


def filter_ge(spark, tables_dir):
    """Places rated at least 4.5."""
    return _filtered(spark, tables_dir, P.Ge("rating", 4.5), ["place_id", "observed_at", "rating"])


def filter_lt(spark, tables_dir):
    """Places observed before 2025-03-01T00:00:00Z."""
    cutoff = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    return _filtered(spark, tables_dir, P.Lt("observed_at", cutoff), ["place_id", "observed_at"])


def filter_le(spark, tables_dir):
    """Places rated at most 1.5."""
    return _filtered(spark, tables_dir, P.Le("rating", 1.5), ["place_id", "observed_at", "rating"])


def filter_in(spark, tables_dir):
    """Places whose category is one of cafe, bakery or market."""
    pred = P.In("category", ("cafe", "bakery", "market"))
    return _filtered(spark, tables_dir, pred, ["place_id", "observed_at", "category"])


def filter_is_null(spark, tables_dir):
    """Places without a name (an empty name is not null)."""
    return _filtered(spark, tables_dir, P.IsNull("name"), ["place_id", "observed_at"])


def filter_is_not_null(spark, tables_dir):
    """Places that have a rating."""
    return _filtered(spark, tables_dir, P.IsNotNull("rating"), ["place_id", "observed_at", "rating"])


def filter_starts_with(spark, tables_dir):
    """Places whose name starts with 'Ka', case-sensitive, no trimming."""
    return _filtered(spark, tables_dir, P.StartsWith("name", "Ka"), ["place_id", "observed_at", "name"])


def filter_ends_with(spark, tables_dir):
    """Places whose name ends with 'grad', case-sensitive, no trimming."""
    return _filtered(spark, tables_dir, P.EndsWith("name", "grad"), ["place_id", "observed_at", "name"])


def filter_contains(spark, tables_dir):
    """Places whose category contains a literal underscore."""
    return _filtered(spark, tables_dir, P.Contains("category", "_"), ["place_id", "observed_at", "category"])


def filter_and(spark, tables_dir):
    """Cafés rated at least 4.0."""
    pred = P.Eq("category", "cafe") & P.Ge("rating", 4.0)
    return _filtered(spark, tables_dir, pred, ["place_id", "observed_at", "category", "rating"])


def filter_or(spark, tables_dir):
    """Places rated at least 4.8 or visited at least 1000 times."""
    pred = P.Ge("rating", 4.8) | P.Ge("visits", 1000)
    return _filtered(spark, tables_dir, pred, ["place_id", "observed_at", "rating", "visits"])


def filter_not(spark, tables_dir):
    """Places whose category is neither cafe nor school; a null category is dropped."""
    pred = P.Not(P.In("category", ("cafe", "school")))
    return _filtered(spark, tables_dir, pred, ["place_id", "observed_at", "category"])


# Reference SQL for each filter, over views named after the tables.
FILTER_SQL = {
    "filter_eq": "SELECT place_id, observed_at, category FROM places WHERE category = 'cafe'",
    "filter_eq_null_safe": "SELECT place_id, observed_at, area_id FROM places "
                           "WHERE NOT (area_id IS NOT DISTINCT FROM 10027)",
    "filter_gt": "SELECT place_id, observed_at, visits FROM places WHERE visits > 100",
    "filter_ge": "SELECT place_id, observed_at, rating FROM places WHERE rating >= 4.5",
    "filter_lt": "SELECT place_id, observed_at FROM places "
                 "WHERE observed_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'",
    "filter_le": "SELECT place_id, observed_at, rating FROM places WHERE rating <= 1.5",
    "filter_in": "SELECT place_id, observed_at, category FROM places "
                 "WHERE category IN ('cafe', 'bakery', 'market')",
    "filter_is_null": "SELECT place_id, observed_at FROM places WHERE name IS NULL",
    "filter_is_not_null": "SELECT place_id, observed_at, rating FROM places WHERE rating IS NOT NULL",
    "filter_starts_with": "SELECT place_id, observed_at, name FROM places WHERE starts_with(name, 'Ka')",
    "filter_ends_with": "SELECT place_id, observed_at, name FROM places WHERE suffix(name, 'grad')",
    "filter_contains": "SELECT place_id, observed_at, category FROM places WHERE contains(category, '_')",
    "filter_and": "SELECT place_id, observed_at, category, rating FROM places "
                  "WHERE category = 'cafe' AND rating >= 4.0",
    "filter_or": "SELECT place_id, observed_at, rating, visits FROM places "
                 "WHERE rating >= 4.8 OR visits >= 1000",
    "filter_not": "SELECT place_id, observed_at, category FROM places "
                  "WHERE NOT (category IN ('cafe', 'school'))",
}
