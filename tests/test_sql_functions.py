"""Spatial SQL functions on shapes whose answers are known."""

import pytest

from geosift.functions import geometry as G
from geosift.functions import sql

CENTROIDS = [
    ("POINT (3 4)", (3, 4)), ("MULTIPOINT (0 0, 4 0, 2 6)", (2, 2)), ("LINESTRING (0 0, 4 0, 4 4)", (3, 1)),
    ("POLYGON ((10 30, 10 32, 14 32, 14 30, 10 30))", (12, 31)),
    # A square with a hole in its left half, and two squares of which one is four times as large.
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (0 0, 2 0, 2 4, 0 4, 0 0))", (3, 2)),
    ("MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((10 0, 10 1, 11 1, 11 0, 10 0)))", (2.9, 0.9)),
    # The part of the highest dimension counts; a polygon without area counts by its outline.
    ("GEOMETRYCOLLECTION (POINT (90 90), LINESTRING (0 0, 2 0))", (1, 0)), ("POLYGON ((0 0, 2 0, 4 0, 0 0))", (2, 0)),
    ("POLYGON EMPTY", None), ("POLYGON ((", None), (None, None),
]


def test_centroid(spark):
    sql.register(spark)
    rows = spark.createDataFrame([(i, wkt) for i, (wkt, _) in enumerate(CENTROIDS)], "i int, wkt string")
    G.with_parsed_geometry(rows, "wkt").createOrReplaceTempView("shapes")
    got = spark.sql("SELECT ST_X(c) AS x, ST_Y(c) AS y, ST_Area(c) AS area FROM (SELECT i, ST_Centroid(geometry) AS c FROM shapes) "
                    "ORDER BY i").collect()
    for r, (wkt, want) in zip(got, CENTROIDS, strict=True):
        assert (r.x, r.y) == (pytest.approx(want) if want else (None, None)), wkt
