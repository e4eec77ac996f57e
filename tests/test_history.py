import pytest
from pyspark.sql import functions as F

from geosift.operators import history
from geosift.plans import geometry_jobs
from tests.compare import diff, duckdb_rows, same_rows, spark_rows

CASES = {
    "latest_areas": geometry_jobs.LATEST_AREAS_SQL,
    "latest_places": geometry_jobs.LATEST_PLACES_SQL,
    "feature_limit": geometry_jobs.FEATURE_LIMIT_SQL,
    "bbox_filter": geometry_jobs.BBOX_FILTER_SQL,
    "grid_density": geometry_jobs.GRID_DENSITY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    got = spark_rows(getattr(geometry_jobs, name)(spark, tables_dir))
    want = duckdb_rows(tables_dir, CASES[name])
    assert same_rows(got, want), diff(got, want)


def test_upsert_ignores_late_old_rows_and_repeats(spark):
    # made-up versions: a late-arriving older observation must not win
    rows = [(1, "a", "2025-01-02", "2025-01-02"), (1, "b", "2025-01-01", "2025-03-01"),
            (1, "b", "2025-01-01", "2025-03-01"), (2, "c", "2025-01-05", "2025-01-05"), (None, "n", "2025-01-01", "2025-01-01")]
    df = (spark.createDataFrame(rows, "place_id long, category string, o string, i string")
               .select("place_id", "category", F.to_timestamp("o").alias("observed_at"),
                       F.to_timestamp("i").alias("ingested_at")))
    first = history.latest_places_of(df)
    again = history.upsert_latest(first, df.limit(3), "place_id", ["observed_at", "ingested_at"])
    want = {(1, "a"), (2, "c"), (None, "n")}
    assert {(r.place_id, r.category) for r in first.collect()} == want
    assert {(r.place_id, r.category) for r in again.collect()} == want
