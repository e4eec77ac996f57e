"""Geometry parsing, export and measures."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from geosift.functions import geometry as G
from geosift.plans import geometry_jobs
from tests.jts_oracle import Jts

WKT_CASES = [
    ("POINT(1 2)", "Point"), ("point ( 1.5  -2e1 )", "Point"), ("LINESTRING(0 0, 1 1, 2 0)", "LineString"),
    ("POLYGON((0 0,4 0,4 4,0 4,0 0),(1 1,1 2,2 2,2 1,1 1))", "Polygon"), ("MULTIPOINT((1 2),(3 4))", "MultiPoint"),
    ("MULTIPOINT(1 2, 3 4)", "MultiPoint"), ("MULTILINESTRING((0 0,1 1),(2 2,3 3))", "MultiLineString"),
    ("MULTIPOLYGON(((0 0,1 0,1 1,0 1,0 0)),((2 2,3 2,3 3,2 3,2 2)))", "MultiPolygon"),
    ("GEOMETRYCOLLECTION(POINT(1 2), LINESTRING(0 0, 1 1))", "GeometryCollection"),
    ("POLYGON EMPTY", "Polygon"), ("GEOMETRYCOLLECTION EMPTY", "GeometryCollection"),
    ("N/A", None), (None, None), ("POLYGON((1 2, 3 4, 5 6))", None), ("POLYGON((0 0,1 0,1 1", None),
    ("POINT(1 2 3)", None), ("LINESTRING(1 2)", None), ("POLYGON((0 0,1 0,1 1,0 1,0 0.5))", None),
]


@pytest.mark.parametrize("wkt,kind", WKT_CASES)
def test_wkt_parse_and_round_trips(spark, wkt, kind):
    df = spark.createDataFrame([(wkt,)], "w string").select(G.parse_wkt("w").alias("g"))
    out = df.select("g", G.parse_wkt(G.to_wkt("g")).alias("w2"), G.parse_geojson(G.to_geojson("g")).alias("j2"))
    row = out.collect()[0]
    assert (row.g.type if row.g else None) == kind
    if kind is not None:
        assert row.w2 == row.g
        assert row.j2 == row.g


GEOJSON_CASES = [
    ('{"type":"Point","coordinates":[1,2,3]}', "Point"), ('{"coordinates": [[1,2],[3,4]], "type":"MultiPoint"}', "MultiPoint"),
    ('{"type":"Point","coordinates":[]}', None), ('{"type":"Point"}', None), ("POINT(1 2)", None),
    ('{"type":"Point","coordinates":[1', None), ('{"type":"Point","coordinates":[1,"2"]}', None),
    ('{"type":"point","coordinates":[1,2]}', None), ('{"type":"Polygon","coordinates":[[[1,2],[3]]]}', None),
]


@pytest.mark.parametrize("text,kind", GEOJSON_CASES)
def test_geojson_parse(spark, text, kind):
    row = spark.createDataFrame([(text,)], "j string").select(G.parse_geojson("j").alias("g")).collect()[0]
    assert (row.g.type if row.g else None) == kind


def test_area_centroid_and_geojson_match_jts(spark, tables_dir_small):
    jts = Jts(spark)
    areas = {r.area_id: r for r in geometry_jobs.geometry_centroid(spark, tables_dir_small).collect()}
    wkts = {r.area_id: r.geom_wkt for r in geometry_jobs.latest_areas(spark, tables_dir_small).collect()}
    gj = {r.area_id: r.geojson for r in geometry_jobs.geometry_to_geojson(spark, tables_dir_small).collect()}
    checked = 0
    for aid, row in areas.items():
        g = jts.read(wkts[aid])
        if g is None or g.isEmpty() or row.cx is None:
            continue
        c = g.getCentroid()
        assert math.isclose(row.cx, c.getX(), abs_tol=1e-9) and math.isclose(row.cy, c.getY(), abs_tol=1e-9)
        coords = json.loads(gj[aid])["coordinates"]
        assert json.loads(gj[aid])["type"] == g.getGeometryType()
        assert coords
        checked += 1
    assert checked > 100
    jts_area = {aid: jts.read(w).getArea() for aid, w in wkts.items() if jts.read(w) is not None}
    ours = {r.area_id: r.area for r in geometry_jobs.sql_area_projection(spark, tables_dir_small).collect()}
    for aid, a in ours.items():
        if a is not None and aid in jts_area:
            assert math.isclose(a, jts_area[aid], rel_tol=1e-12, abs_tol=1e-15)


def test_buffer_job_close_to_jts(spark, tables_dir):
    jts = Jts(spark)
    wkts = {r.area_id: r.geom_wkt for r in geometry_jobs.latest_areas(spark, tables_dir).collect()}
    rows = geometry_jobs.geometry_buffer(spark, tables_dir).collect()
    assert rows
    for r in rows:
        ref = jts.read(wkts[r.area_id]).buffer(geometry_jobs.BUFFER_DISTANCE, 64).getArea()
        assert math.isclose(r.buffer_area, ref, rel_tol=1e-4)


def test_wkt_spacing_numbers_and_brackets(spark):
    same = ["POINT (0.5 1)", "\tpoint\n(\n.5   1. )\n", "POINT(+0.5 1)", "POINT (5e-1 1)"]
    bad = ["POINT (0.5 1))", "POINT ((0.5 1)", "POINT 0.5 1", "POINT (0.5)"]
    df = spark.createDataFrame([(t,) for t in same + bad], "t string")
    boxes = [r.b for r in df.select(G.parse_wkt("t")["bbox"].alias("b")).collect()]
    assert [tuple(b) for b in boxes[:4]] == [(0.5, 1.0, 0.5, 1.0)] * 4 and boxes[4:] == [None] * 4


def test_geojson_must_be_json_and_nothing_else(spark):
    good = '{"type":"Point","coordinates":[1,2]}'
    line = '{"type":"LineString","coordinates":[[1,2],[3,4]]}'
    bad = [good + " x", line + line, line + "," + line, line.replace('"', "'"), '{"type":"MultiPoint","coordinates":[[[1,2]]]}', ""]
    df = spark.createDataFrame([(t,) for t in [good, line, *bad]], "t string")
    kinds = [r.k for r in df.select(G.parse_geojson("t")["type"].alias("k")).collect()]
    assert kinds == ["Point", "LineString"] + [None] * len(bad)
