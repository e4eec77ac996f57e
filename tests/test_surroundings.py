"""Joins of any feature tables, and places related to their surroundings, against JTS or brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from geosift.functions import geometry as G
from geosift.functions import pip, sql
from geosift.functions.wkt import read_wkt
from geosift.operators import history, layers
from geosift.operators import spatial_join as SJ
from geosift.plans import spatial_filters, surroundings
from geosift.sources import tables
from tests.jts_oracle import Jts
from tests.test_spatial_queries import _current_areas, _points_wkt, _usable

PREDICATES = ["contains", "within", "overlaps", "touches", "crosses"]


@pytest.fixture(scope="module")
def geometries(spark, tables_dir):
    """JTS geometries of current areas, shapes, routes and current places by id."""
    jts = Jts(spark)
    read = lambda rows: {r[0]: g for r in rows if (g := _usable(jts, r[1])) is not None}
    places = history.latest_places_of(tables.places(spark, tables_dir)).select("place_id", "geom_json", "area_id").collect()
    return {"areas": read((r["area_id"], r["geom_wkt"]) for r in _current_areas(spark, tables_dir)),
            "shapes": read(tables.query_shapes(spark, tables_dir).select("shape_id", "geom_wkt").collect()),
            "routes": read(tables.routes(spark, tables_dir).select("route_id", "geom_wkt").collect()),
            "places": read((r["place_id"], _points_wkt(r["geom_json"])) for r in places),
            "declared": {r["place_id"]: r["area_id"] for r in places}}


def test_sql_shape_relations(spark, tables_dir, geometries):
    want = {(s, a): tuple(getattr(g, p)(h) for p in PREDICATES) for s, h in geometries["shapes"].items()
            for a, g in geometries["areas"].items() if g.intersects(h)}
    got = [tuple(r) for r in spatial_filters.sql_shape_relations(spark, tables_dir).select("shape_id", "area_id", *PREDICATES).collect()]
    assert len(got) == len(want) and {r[:2]: r[2:] for r in got} == want


def test_spatial_functions_filter_a_view_in_sql(spark, tables_dir, geometries):
    sql.register(spark)
    areas = history.latest_areas_of(tables.admin_areas(spark, tables_dir))
    areas.select("area_id", F.expr("ST_GeomFromWKT(geom_wkt)").alias("geometry")).createOrReplaceTempView("areas")
    window = "POLYGON((10 30, 10.02 30, 10.02 30.02, 10 30.02, 10 30))"
    got = spark.sql(f"SELECT area_id FROM areas WHERE ST_Intersects(geometry, ST_GeomFromWKT('{window}'))").collect()
    shape = Jts(spark).read(window)
    assert sorted(r[0] for r in got) == sorted(a for a, g in geometries["areas"].items() if g.intersects(shape))


def test_join_of_mixed_sizes_and_types(spark):
    """Made-up boxes, lines and points from tiny to very large."""
    rng = random.Random(3)
    texts = ["POINT(0 0)", "POLYGON EMPTY", None, "no geometry"]
    for _ in range(60):
        x, y, s = rng.randrange(-64, 64) / 4, rng.randrange(-64, 64) / 4, 2.0 ** rng.randrange(-8, 7)
        texts += [f"POLYGON(({x} {y}, {x + s} {y}, {x + s} {y + s}, {x} {y + s}, {x} {y}))",
                  f"LINESTRING({x} {y}, {x + s} {y + s})", f"MULTIPOINT({x} {y}, {x + s} {y})"]
    df = layers.materialize(layers.with_geometry(spark.createDataFrame(list(enumerate(texts)), "a long, wkt string"), "wkt"))
    jts = Jts(spark)
    read = {i: g for i, t in enumerate(texts) if (g := jts.read(t) if t and t != "no geometry" else None) and not g.isEmpty()}
    for predicate in ("intersects", "within"):
        want = {(i, j) for i, g in read.items() for j, h in read.items() if getattr(g, predicate)(h)}
        got = [tuple(r) for r in SJ.spatial_join(df, df.withColumnRenamed("a", "b"), "a", "b", predicate).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_split_join_keeps_every_pair(spark):
    many = spark.range(1000).select("id", F.when(F.col("id") < 700, 0).otherwise(F.col("id") % 7).alias("k"))
    few = spark.range(7).select(F.col("id").cast("int").alias("k"), F.col("id").alias("other"))
    many = many.withColumn("k", F.col("k").cast("int"))
    plain = Counter(tuple(r) for r in many.join(few, "k").select("id", "other").collect())
    assert Counter(tuple(r) for r in SJ.split_join(many, "id", few, ["k"], 50).select("id", "other").collect()) == plain


def test_nearest_route_per_place(spark, tables_dir, geometries):
    got = {r["place_id"]: r for r in surroundings.nearest_route_per_place(spark, tables_dir).collect()}
    assert got.keys() == geometries["places"].keys()
    for p, h in list(geometries["places"].items())[:400]:
        far = {r: g.distance(h) for r, g in geometries["routes"].items()}
        least = min(far.values())
        assert got[p]["distance"] == pytest.approx(least, abs=1e-9)
        assert got[p]["route_id"] == min(r for r, x in far.items() if x <= least + 1e-9)


def test_nearest_lines_far_away_tied_and_missing(spark):
    wkt = [(5, "LINESTRING(0 0, 100 1)"), (4, "LINESTRING(0 0, 0 2)"), (3, "LINESTRING(7 7, 7 7)")]
    lines = layers.with_geometry(spark.createDataFrame(wkt, "route_id long, wkt string"), "wkt")
    segments = lines.select("route_id", F.explode(pip.path_segments(F.col("geometry"))).alias("e"))
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 7.0, 8.0), (3, -50000.0, 0.0), (4, 50.0, 2.5), (4, 900.0, 0.0)],
                                   "place_id long, x double, y double")
    got = {r["place_id"]: (r["route_id"], r["distance"]) for r in surroundings.nearest_lines(points, segments).collect()}
    assert got == {1: (4, 0.0), 2: (3, 1.0), 3: (4, 50000.0), 4: (5, pytest.approx(2 * math.cos(math.atan(0.01))))}
    none = surroundings.nearest_lines(points, segments.limit(0)).collect()
    assert sorted(map(tuple, none)) == [(i, None, None) for i in (1, 2, 3, 4)]


def test_nearest_lines_stores_no_candidates(spark, monkeypatch):
    stored, write = [], surroundings.S.checkpoint
    monkeypatch.setattr(surroundings.S, "checkpoint", lambda df: stored.append(write(df)) or stored[-1])
    segments = spark.range(100).selectExpr("id as route_id", "struct(0D as x1, id / 1000 as y1, 1D as x2, id / 1000 as y2) as e")
    points = spark.range(300).selectExpr("id as place_id", "id / 300 as x", "0.2D as y")
    got = surroundings.nearest_lines(points, segments).collect()
    assert {(r["place_id"], r["route_id"]) for r in got} == {(i, 99) for i in range(300)}
    assert max(df.count() for df in stored) < 3000  # there are 30000 pairs


def test_same_name_groups(spark):
    rng, d = random.Random(1), 1.0
    rows = [(i // 2, rng.choice("ab"), rng.randrange(160) / 8, rng.randrange(160) / 8) for i in range(400)]
    names = dict((p, n) for p, n, *_ in rows)
    rows = [(p, names[p], x, y) for p, _, x, y in rows] + [(1000 + i, "c", 5.0, 5.0) for i in range(50)] + [(2000, "c", 9.0, 9.0)]
    group = {r[0]: r[0] for r in rows}
    find = lambda p: p if group[p] == p else find(group[p])
    for p, q in combinations(rows, 2):
        if p[1] == q[1] and math.dist(p[2:], q[2:]) <= d:
            a, b = sorted((find(p[0]), find(q[0])))
            group[b] = a
    sizes = Counter(map(find, group))
    want = {(p, find(p), sizes[find(p)]) for p in group if sizes[find(p)] > 1}
    points = spark.createDataFrame(rows, "place_id long, name string, x double, y double")
    got = [tuple(r) for r in surroundings.same_name_groups(points, d).collect()]
    assert len(got) == len(want) and set(got) == want


def _simple_wkt(g):
    """WKT of the simple geometries in a GeoJSON geometry; none if it is missing or unreadable."""
    kind = g and g.get("type")
    if kind == "GeometryCollection":
        return [w for m in g["geometries"] for w in _simple_wkt(m)]
    if kind not in ("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon"):
        return []
    text = lambda c: f"{c[0]} {c[1]}" if not isinstance(c[0], list) else "(" + ", ".join(map(text, c)) + ")"
    try:
        body = text(g["coordinates"])
        return [f"{kind.upper()} " + (f"({body})" if kind == "Point" else body)]
    except (KeyError, IndexError, TypeError):
        return []


WKT = ["POINT(1 2)", " point ( 1  2 ) ", "POINT(1 2))", "POINT(1)", "POINT EMPTY", "LINESTRING(0 0, 1 .5)", "LINESTRING(0 0)",
       "POLYGON((0 0, 1 0, 1 1, 0 0))", "POLYGON((0 0, 1 0, 1 1))", "MULTIPOINT(1 2, 3 4)", "MULTIPOINT((1 2), (3 4))",
       "GEOMETRYCOLLECTION(POINT(1 2), GEOMETRYCOLLECTION(LINESTRING(0 0, 1 1), GEOMETRYCOLLECTION(POINT(5 6))), POINT(7 8))",
       "GEOMETRYCOLLECTION(GEOMETRYCOLLECTION EMPTY, POINT(1 2))", "GEOMETRYCOLLECTION(POINT(1 2)), GEOMETRYCOLLECTION(POINT(3 4))",
       "GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(POINT(1 2))", "GEOMETRYCOLLECTION EMPTY", "MULTIPOLYGON(((0 0, 1 0, 1 1, 0 0)))", "", None]


def test_wkt_readers_agree_and_read_nested_collections(spark):
    df = spark.createDataFrame(list(enumerate(WKT)), "i int, wkt string")
    built_in = {r["i"]: r["g"] and r["g"].asDict(True) for r in df.select("i", G.parse_wkt("wkt").alias("g")).collect()}
    assert built_in == {i: read_wkt(t) for i, t in enumerate(WKT)}
    assert [len(p["parts"]) if p else None for p in map(read_wkt, WKT)] == [
        1, 1, None, None, 0, 1, None, 1, None, 2, 2, 4, 1, None, None, 0, 1, None, None]
