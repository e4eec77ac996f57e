"""Point-in-polygon and point-to-segment tests as built-in expressions.

Polygons are reduced to their edges ``struct<x1, y1, x2, y2>``.  A point's
location is decided by ray casting towards +x with a half-open rule in y (so
a ray through a vertex counts once) and an explicit on-edge test for the
boundary.  Orientation signs are exact for coordinates that are binary
fractions of moderate size, which is how the feature data is written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x1", "y1", "x2", "y2")])


def ring_edges(ring: Column) -> Column:
    """Non-degenerate edges of a closed ring or path."""
    n = F.size(ring)
    segs = F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), lambda a, b: F.struct(
        a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")))
    return F.filter(segs, lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"]))


def merge_collinear(ring: Column) -> Column:
    """Drop interior vertices that lie on a straight run between their neighbours.

    A vertex is dropped only when it is collinear with both neighbours and
    the path keeps its direction through it, so the ring covers the same
    points and casts the same ray crossings with fewer edges.
    """
    n = F.size(ring)

    def keep(i):
        a, b, c = ring[i - 1], ring[i], ring[i + 1]
        cross = (b["x"] - a["x"]) * (c["y"] - b["y"]) - (b["y"] - a["y"]) * (c["x"] - b["x"])
        dot = (b["x"] - a["x"]) * (c["x"] - b["x"]) + (b["y"] - a["y"]) * (c["y"] - b["y"])
        return (cross != 0) | (dot <= 0)

    inner = F.when(n >= 3, F.filter(F.sequence(F.lit(1), n - 2), keep)).otherwise(F.array().cast("array<int>"))
    idx = F.concat(F.array(F.lit(0)), inner, F.array(n - 1))
    return F.when(n >= 3, F.transform(idx, lambda i: ring[i])).otherwise(ring)


def polygon_edges(geom: Column) -> Column:
    """Edges of all rings of all polygon parts of a geometry (straight runs merged)."""
    polys = F.filter(geom["parts"], lambda p: p["dim"] == 2)
    return F.flatten(F.transform(polys, lambda p: F.flatten(
        F.transform(p["rings"], lambda r: ring_edges(merge_collinear(r))))))


def path_segments(geom: Column) -> Column:
    """Segments of all line parts, those without length included, so that every part has some."""
    lines = F.filter(geom["parts"], lambda p: p["dim"] == 1)
    return F.flatten(F.transform(lines, lambda p: F.zip_with(
        F.slice(p["rings"][0], 1, F.size(p["rings"][0]) - 1), F.slice(p["rings"][0], 2, F.size(p["rings"][0]) - 1),
        lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")))))


def line_edges(geom: Column) -> Column:
    """Segments of all line parts of a geometry."""
    lines = F.filter(geom["parts"], lambda p: p["dim"] == 1)
    return F.flatten(F.transform(lines, lambda p: ring_edges(p["rings"][0])))


def orient(e: Column, x: Column, y: Column) -> Column:
    """Twice the signed area of (edge start, edge end, point); positive when the point is left."""
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def clear_of(e: Column, x: Column, y: Column) -> Column:
    """The point is so far from the edge's line that no rounding, of the coordinates included, can change its side."""
    dx, dy = F.abs(e["x2"] - e["x1"]), F.abs(e["y2"] - e["y1"])
    return F.abs(orient(e, x, y)) > 2e-15 * (dx * (F.abs(y) + F.abs(e["y1"])) + dy * (F.abs(x) + F.abs(e["x1"])))


def on_edge(e: Column, x: Column, y: Column) -> Column:
    return ((orient(e, x, y) == 0) &
            (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"])) &
            (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"])))


def crosses_ray(e: Column, x: Column, y: Column) -> Column:
    """The ray from (x, y) towards +x crosses the edge (half-open in y)."""
    o = orient(e, x, y)
    up = (e["y1"] <= y) & (y < e["y2"])
    down = (e["y2"] <= y) & (y < e["y1"])
    return (up & (o > 0)) | (down & (o < 0))


def location(edges: Column, x: Column, y: Column) -> Column:
    """'boundary', 'interior' or 'exterior' of a point against a polygon's edges."""
    crossings = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(crosses_ray(e, x, y), 1).otherwise(0))
    return (F.when(F.exists(edges, lambda e: on_edge(e, x, y)), F.lit("boundary"))
             .when(crossings % 2 == 1, F.lit("interior"))
             .otherwise(F.lit("exterior")))


def segment_distance2(e: Column, x: Column, y: Column) -> Column:
    """Squared distance from a point to a closed segment."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = (x - e["x1"]) * dx + (y - e["y1"]) * dy
    d_start = (x - e["x1"]) * (x - e["x1"]) + (y - e["y1"]) * (y - e["y1"])
    d_end = (x - e["x2"]) * (x - e["x2"]) + (y - e["y2"]) * (y - e["y2"])
    cross = dx * (y - e["y1"]) - dy * (x - e["x1"])
    return (F.when(t <= 0, d_start)
             .when(t >= len2, d_end)
             .otherwise(cross * cross / len2))


def within_distance(e: Column, x: Column, y: Column, d: float) -> Column:
    """The point lies within distance d of the segment (distance d included).

    Compared without division where possible: inside the segment's span the
    test is cross^2 <= d^2 * len^2, which is exact for axis-aligned segments.
    """
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = (x - e["x1"]) * dx + (y - e["y1"]) * dy
    d_start = (x - e["x1"]) * (x - e["x1"]) + (y - e["y1"]) * (y - e["y1"])
    d_end = (x - e["x2"]) * (x - e["x2"]) + (y - e["y2"]) * (y - e["y2"])
    cross = dx * (y - e["y1"]) - dy * (x - e["x1"])
    d2 = F.lit(d * d)
    return (F.when(t <= 0, d_start <= d2)
             .when(t >= len2, d_end <= d2)
             .otherwise(cross * cross <= d2 * len2))


def segments_meet(e: Column, w: Column) -> Column:
    """Two closed segments share a point (exact for binary-fraction coordinates)."""
    o1 = orient(e, w["x1"], w["y1"])
    o2 = orient(e, w["x2"], w["y2"])
    o3 = orient(w, e["x1"], e["y1"])
    o4 = orient(w, e["x2"], e["y2"])
    proper = (F.signum(o1) * F.signum(o2) < 0) & (F.signum(o3) * F.signum(o4) < 0)
    return (proper | on_edge(e, w["x1"], w["y1"]) | on_edge(e, w["x2"], w["y2"]) |
            on_edge(w, e["x1"], e["y1"]) | on_edge(w, e["x2"], e["y2"]))


def part_anchors(geom: Column) -> Column:
    """One position per part (its first vertex): array<struct<x, y>>."""
    return F.transform(geom["parts"], lambda p: p["rings"][0][0])


def all_edges(geom: Column) -> Column:
    """Edges of polygon rings and line parts together."""
    return F.concat(polygon_edges(geom), line_edges(geom))


def intersects_constant(geom: Column, shape_edges: list, shape_poly_edges: list, shape_anchors: list,
                        shape_points: list) -> Column:
    """``geom`` intersects a constant shape, closed sets, as built-in expressions.

    Two geometries meet when a segment of one meets a segment of the other,
    or when one part lies wholly inside the other, which one vertex per part
    decides once no boundaries meet; isolated points are tested directly.
    The shape comes as Python lists of (x1, y1, x2, y2) edges and (x, y)
    points, turned into literals.
    """
    def edges_lit(edges):
        return F.array(*[F.struct(F.lit(float(a)).alias("x1"), F.lit(float(b)).alias("y1"),
                                  F.lit(float(c)).alias("x2"), F.lit(float(d)).alias("y2"))
                         for a, b, c, d in edges]) if edges else F.array().cast(T.ArrayType(EDGE))
    w_all, w_poly = edges_lit(shape_edges), edges_lit(shape_poly_edges)
    g_edges = all_edges(geom)
    g_poly = polygon_edges(geom)
    g_points = F.transform(F.filter(geom["parts"], lambda p: p["dim"] == 0), lambda p: p["rings"][0][0])
    cross = F.exists(g_edges, lambda e: F.exists(w_all, lambda w: segments_meet(e, w)))
    g_in_shape = F.exists(part_anchors(geom), lambda v: location(w_poly, v["x"], v["y"]) != "exterior") \
        if shape_poly_edges else F.lit(False)
    shape_in_g = F.lit(False)
    for x, y in list(shape_anchors) + list(shape_points):
        shape_in_g = shape_in_g | (location(g_poly, F.lit(float(x)), F.lit(float(y))) != "exterior")
    g_points_on_shape = F.exists(g_points, lambda v: F.exists(w_all, lambda w: on_edge(w, v["x"], v["y"]))) \
        if shape_edges else F.lit(False)
    shape_points_on_g = F.lit(False)
    for x, y in shape_points:
        shape_points_on_g = shape_points_on_g | F.exists(g_edges, lambda e: on_edge(e, F.lit(float(x)), F.lit(float(y))))
        shape_points_on_g = shape_points_on_g | F.exists(g_points, lambda v: (v["x"] == float(x)) & (v["y"] == float(y)))
    return F.when(geom.isNotNull(), F.coalesce(cross | g_in_shape | shape_in_g | g_points_on_shape | shape_points_on_g,
                                               F.lit(False)))


def segments_overlap(e: Column, w: Column) -> Column:
    """Two segments lie on one line and share a piece of positive length."""
    collinear = (orient(e, w["x1"], w["y1"]) == 0) & (orient(e, w["x2"], w["y2"]) == 0)
    by_x = F.abs(e["x2"] - e["x1"]) >= F.abs(e["y2"] - e["y1"])
    lo_x = F.greatest(F.least(e["x1"], e["x2"]), F.least(w["x1"], w["x2"]))
    hi_x = F.least(F.greatest(e["x1"], e["x2"]), F.greatest(w["x1"], w["x2"]))
    lo_y = F.greatest(F.least(e["y1"], e["y2"]), F.least(w["y1"], w["y2"]))
    hi_y = F.least(F.greatest(e["y1"], e["y2"]), F.greatest(w["y1"], w["y2"]))
    return collinear & F.when(by_x, lo_x < hi_x).otherwise(lo_y < hi_y)


def intersects(a: Column, b: Column) -> Column:
    """Two geometries of any type share a point, closed sets; false where one is null or empty.

    Segments of both meet, or one part lies in the other geometry, which one vertex per part decides.  Both
    should be stored columns: a parser behind them would run again for each use.
    """
    edges = lambda g: F.concat(polygon_edges(g), path_segments(g))
    points = lambda g: F.transform(F.filter(g["parts"], lambda p: p["dim"] == 0), lambda p: p["rings"][0][0])
    within = lambda g, other: F.exists(part_anchors(g), lambda v: location(polygon_edges(other), v["x"], v["y"]) != "exterior")
    on_line = lambda g, other: F.exists(points(g), lambda v: F.exists(edges(other), lambda e: on_edge(e, v["x"], v["y"])))
    found = (F.exists(edges(a), lambda e: F.exists(edges(b), lambda w: segments_meet(e, w))) | within(a, b) | within(b, a) |
             on_line(a, b) | on_line(b, a) | F.arrays_overlap(points(a), points(b)))
    return F.coalesce(found, F.lit(False))
