"""Spatial queries on the real tables against a brute-force JTS evaluation."""

import re

import pytest
from pyspark.sql import functions as F

from geosift.functions import geometry as G
from geosift.functions import pip
from geosift.operators import history, layers
from geosift.plans import geometry_jobs, spatial_filters
from geosift.sources import tables
from tests.jts_oracle import Jts


def _current_areas(spark, d):
    return history.latest_areas_of(tables.admin_areas(spark, d)).select(
        "area_id", "name", "admin_level", "parent_id", "geom_wkt").collect()


def _shape(spark, d, label):
    return tables.query_shapes(spark, d).where(F.col("label") == label).collect()[0]["geom_wkt"]


def _usable(jts, wkt):
    g = jts.read(wkt)
    if g is None or g.isEmpty():
        return None
    return g


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _points_wkt(text):
    """MULTIPOINT WKT of a GeoJSON Point/MultiPoint with numeric positions, else None."""
    import json
    try:
        obj = json.loads(text) if text else None
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    coords = obj.get("coordinates")
    if obj.get("type") == "Point":
        coords = [coords]
    elif obj.get("type") != "MultiPoint":
        return None
    if not isinstance(coords, list) or not coords:
        return None
    for c in coords:
        if not isinstance(c, list) or len(c) < 2 or not _number(c[0]) or not _number(c[1]):
            return None
    return "MULTIPOINT(" + ", ".join(f"({float(c[0])!r} {float(c[1])!r})" for c in coords) + ")"


FILTERS = [
    ("spatial_intersects", "offset window", lambda a, s: a.intersects(s), None),
    ("spatial_contains", "cell edge point", lambda a, s: a.contains(s), None),
    ("spatial_within", "holed window", lambda a, s: a.within(s), None),
    ("spatial_overlaps", "triangle", lambda a, s: a.overlaps(s), None),
    ("spatial_touches", "cell-aligned square", lambda a, s: a.touches(s), None),
    ("flagship_window_query", "central window", lambda a, s: a.intersects(s), 3),
]


@pytest.mark.parametrize("name,label,pred,level", FILTERS)
def test_area_filters_match_jts(spark, tables_dir_small, name, label, pred, level):
    jts = Jts(spark)
    shape = jts.read(_shape(spark, tables_dir_small, label))
    want = set()
    for r in _current_areas(spark, tables_dir_small):
        g = _usable(jts, r["geom_wkt"])
        if g is None or (level is not None and r["admin_level"] != level):
            continue
        if pred(g, shape):
            want.add(r["area_id"])
    got = {r["area_id"] for r in getattr(spatial_filters, name)(spark, tables_dir_small).collect()}
    assert got == want


def test_point_name_lookup_matches_jts(spark, tables_dir_small):
    jts = Jts(spark)
    shape = jts.read(_shape(spark, tables_dir_small, "cell interior point"))
    want = set()
    for r in _current_areas(spark, tables_dir_small):
        g = _usable(jts, r["geom_wkt"])
        if g is not None and r["name"] is not None and "a" in r["name"] and g.contains(shape):
            want.add(r["area_id"])
    got = {r["area_id"] for r in spatial_filters.point_name_lookup(spark, tables_dir_small).collect()}
    assert got == want


def test_route_crossings_match_jts(spark, tables_dir_small):
    jts = Jts(spark)
    shape = jts.read(_shape(spark, tables_dir_small, "central window"))
    want = set()
    for r in tables.routes(spark, tables_dir_small).collect():
        g = _usable(jts, r["geom_wkt"])
        if g is not None and g.crosses(shape):
            want.add(r["route_id"])
    got = {r["route_id"] for r in spatial_filters.spatial_crosses(spark, tables_dir_small).collect()}
    assert got == want


def _current_points(spark, d):
    rows = history.latest_places_of(tables.places(spark, d)).select("place_id", "area_id", "geom_json").collect()
    out = []
    for r in rows:
        wkt = _points_wkt(r["geom_json"])
        if wkt is not None:
            out.append((r["place_id"], r["area_id"], wkt))
    return out


def _xy(wkt):
    inner = wkt[len("MULTIPOINT("):-1]
    return [tuple(float(v) for v in p.strip("() ").split()) for p in inner.split("),")]


@pytest.mark.parametrize("job", [spatial_filters.flagship_window_query, spatial_filters.point_name_lookup,
                                 spatial_filters.spatial_intersects, geometry_jobs.area_filter])
def test_each_geometry_text_is_parsed_once(spark, tables_dir, job):
    plan = job(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Generate explode(array(" in line for line in plan) == 1
    assert not [line for line in plan if "geom_wkt" in line and ("Filter" in line or "size(" in line) and "Generate" not in line]


def test_merges_read_only_the_columns_they_need(spark, tables_dir):
    for job, columns in ((geometry_jobs.bbox_filter, {"area_id", "updated_at", "bbox_xmax", "bbox_ymin"}),
                         (geometry_jobs.feature_limit, {"area_id", "updated_at", "name"})):
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        read = re.search(r"ReadSchema: struct<(.*?)>", plan)[1]
        assert {c.split(":")[0] for c in read.split(",")} == columns


def test_area_counts_match_jts(spark, tables_dir_small):
    jts = Jts(spark)
    usable = [g for r in _current_areas(spark, tables_dir_small) if (g := _usable(jts, r["geom_wkt"])) is not None]
    assert geometry_jobs.area_filter(spark, tables_dir_small).first()[0] == sum(g.getArea() > 0.0002 for g in usable)


def test_geometry_area_matches_jts(spark, tables_dir):
    jts = Jts(spark)
    texts = {(r[0], r[1]): r[2] for r in tables.admin_areas(spark, tables_dir).select("area_id", "updated_at", "geom_wkt").collect()}
    for r in geometry_jobs.geometry_area(spark, tables_dir).collect():
        g = _usable(jts, texts[r[0], r[1]])
        assert g is None or r["area"] == pytest.approx(g.getArea(), abs=1e-12)


def test_other_shapes_intersect_as_in_jts(spark):
    """Shapes of every type, made up so that they meet inside, on edges, at corners and not at all."""
    texts = ["POINT(1 1)", "POINT(2 2)", "MULTIPOINT((0 0), (5 5))", "LINESTRING(0 0, 4 4)", "LINESTRING(0 2, 2 2)", "LINESTRING(6 0, 6 6)",
             "POLYGON((1 1, 3 1, 3 3, 1 3, 1 1))", "POLYGON((0 0, 6 0, 6 6, 0 6, 0 0), (1 1, 5 1, 5 5, 1 5, 1 1))",
             "MULTIPOLYGON(((7 7, 8 7, 8 8, 7 7)), ((2 0, 3 0, 3 1, 2 0)))", "GEOMETRYCOLLECTION(POINT(5 5), LINESTRING(7 7, 9 7))",
             "POINT EMPTY"]
    jts, pairs = Jts(spark), [(a, b) for a in texts for b in texts]
    rows = spark.createDataFrame(pairs, "a string, b string")
    stored = layers.materialize(rows.select("a", "b", G.parse_wkt("a").alias("ga"), G.parse_wkt("b").alias("gb")))
    got = {(r[0], r[1]): r[2] for r in stored.select("a", "b", pip.intersects(F.col("ga"), F.col("gb"))).collect()}
    assert got == {(a, b): _meets(jts, a, b) for a, b in pairs}


def _meets(jts, a, b):
    """JTS relates collections member by member only."""
    parts = [[g.getGeometryN(i) for i in range(g.getNumGeometries())] for g in (jts.read(a), jts.read(b))]
    return any(p.intersects(q) for p in parts[0] for q in parts[1])
