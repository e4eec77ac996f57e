import pytest

from geosift.plans import place_filters
from tests.compare import diff, duckdb_rows, same_rows, spark_rows


@pytest.mark.parametrize("name", sorted(place_filters.FILTER_SQL))
def test_filter_matches_sql(spark, tables_dir, name):
    got = spark_rows(getattr(place_filters, name)(spark, tables_dir))
    want = duckdb_rows(tables_dir, place_filters.FILTER_SQL[name])
    assert same_rows(got, want), diff(got, want)


def test_filters_reach_parquet_scan(spark, tables_dir):
    plan = place_filters.filter_and(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(category), IsNotNull(rating), EqualTo(category,cafe)" in plan
    assert "ReadSchema: struct<place_id:bigint,category:string,observed_at:timestamp,rating:double>" in plan


def test_odd_rows_three_valued_logic(spark):
    from geosift.operators import filters as P

    # made-up rows with nulls, repeats and tricky text for the test
    df = spark.createDataFrame(
        [(1, "cafe", 4.9, None), (1, "cafe", 4.9, None), (2, None, None, 2000), (3, " cafe", 1.0, 5),
         (4, "bus_stop", None, None), (5, "Bus Stop", 4.8, 1000), (6, "a%b", 2.0, 1)],
        "id long, category string, rating double, visits int")

    def ids(pred):
        return sorted(r.id for r in P.apply(df, pred).collect())

    assert ids(P.Eq("category", "cafe")) == [1, 1]
    assert ids(P.Or(P.Ge("rating", 4.8), P.Ge("visits", 1000))) == [1, 1, 2, 5]
    assert ids(P.Not(P.In("category", ("cafe", "school")))) == [3, 4, 5, 6]
    assert ids(P.Contains("category", "_")) == [4]
    assert ids(P.Contains("category", "%")) == [6]
    assert ids(P.Not(P.EqNullSafe("visits", 1000))) == [1, 1, 2, 3, 4, 6]
