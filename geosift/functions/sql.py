"""Spatial functions for Spark SQL.

``register(spark)`` defines them over the geometry struct.  Measures are SQL
bodies (``CREATE TEMPORARY FUNCTION ... RETURN``), so they run as built-in
expressions:

* ``ST_Area(g)``: planar area, shells minus holes, 0 for points and lines;
* ``ST_X(g)``, ``ST_Y(g)``: coordinates of a point geometry;
* ``ST_Centroid(g)``: centre of mass as a point, by area, or else by length, or else of the points; NULL if empty.

Constructors and exact predicates are Arrow UDFs:

* ``ST_GeomFromWKT(text)``: a geometry, or NULL for unreadable text;
* ``ST_Intersects``, ``ST_Contains``, ``ST_Within``, ``ST_Overlaps``,
  ``ST_Touches``, ``ST_Crosses`` ``(a, b)``: the standard predicates of a
  relative to b, NULL if either is.

To filter one table, write the predicate in ``WHERE``.  To relate two tables,
take candidates from ``geosift.operators.spatial_join.box_matches`` instead of
joining on a predicate, which would compare every row with every other.

The geometry column comes from ``ST_GeomFromWKT``, or from
``geosift.functions.geometry`` (``with_parsed_geometry``).  The predicates need
the latter stored, as ``geosift.operators.layers.materialize`` does: Spark would
otherwise move the parser into their arguments, where it cannot run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from geosift.functions import spatial_udf

GEOMETRY_SQL_TYPE = (
    "STRUCT<type: STRING, parts: ARRAY<STRUCT<dim: INT, rings: ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>>, "
    "bbox: STRUCT<xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE>>"
)

# Twice the signed area of ring r, with vertices taken relative to the first one.
_RING_AREA2 = (
    "aggregate(sequence(1, size(r) - 1), 0D, (t, i) -> t + "
    "(r[i - 1].x - r[0].x) * (r[i].y - r[0].y) - (r[i].x - r[0].x) * (r[i - 1].y - r[0].y))"
)

ST_AREA = f"""
CREATE OR REPLACE TEMPORARY FUNCTION ST_Area(g {GEOMETRY_SQL_TYPE})
RETURNS DOUBLE
RETURN CASE WHEN g IS NULL THEN NULL ELSE aggregate(g.parts, 0D, (acc, p) -> acc + CASE WHEN p.dim = 2 THEN
  aggregate(transform(p.rings, (r, k) -> CASE WHEN k = 0 THEN 1D ELSE -1D END * abs({_RING_AREA2})), 0D,
            (s, v) -> s + v) / 2D
  ELSE 0D END) END
"""

ST_X = f"""
CREATE OR REPLACE TEMPORARY FUNCTION ST_X(g {GEOMETRY_SQL_TYPE})
RETURNS DOUBLE
RETURN CASE WHEN g.type = 'Point' AND size(g.parts) = 1 THEN g.parts[0].rings[0][0].x END
"""

ST_Y = f"""
CREATE OR REPLACE TEMPORARY FUNCTION ST_Y(g {GEOMETRY_SQL_TYPE})
RETURNS DOUBLE
RETURN CASE WHEN g.type = 'Point' AND size(g.parts) = 1 THEN g.parts[0].rings[0][0].y END
"""


# Weighted sums: the weight, and the weight times each coordinate.
_ZERO = "named_struct('w', 0D, 'x', 0D, 'y', 0D)"
_SUM = f"{_ZERO}, (t, v) -> named_struct('w', t.w + v.w, 'x', t.x + v.x, 'y', t.y + v.y)"
_CROSS = "((r[i - 1].x - r[0].x) * (r[i].y - r[0].y) - (r[i].x - r[0].x) * (r[i - 1].y - r[0].y))"
# Of the triangles that a ring's edges form with its first vertex; the coordinates are three times the offset from it.
_TRIANGLES = f"""aggregate(sequence(1, size(r) - 1), {_ZERO}, (t, i) -> named_struct('w', t.w + {_CROSS},
  'x', t.x + (r[i - 1].x + r[i].x - 2 * r[0].x) * {_CROSS}, 'y', t.y + (r[i - 1].y + r[i].y - 2 * r[0].y) * {_CROSS}))"""
_BY_AREA = f"""aggregate(flatten(transform(filter(g.parts, p -> p.dim = 2), p -> transform(p.rings, (r, k) ->
  transform(array({_TRIANGLES}), s -> transform(array(signum(s.w) * if(k = 0, 1D, -1D)), side -> named_struct('w', side * s.w,
  'x', side * (s.w * r[0].x + s.x / 3), 'y', side * (s.w * r[0].y + s.y / 3)))[0])[0]))), {_SUM})"""
_BY_LENGTH = f"""aggregate(flatten(flatten(transform(filter(g.parts, p -> p.dim > 0), p -> transform(p.rings, r ->
  transform(sequence(1, size(r) - 1), i -> transform(array(sqrt(power(r[i].x - r[i - 1].x, 2) + power(r[i].y - r[i - 1].y, 2))),
  l -> named_struct('w', l, 'x', l * (r[i - 1].x + r[i].x) / 2, 'y', l * (r[i - 1].y + r[i].y) / 2))[0]))))), {_SUM})"""
_BY_POSITION = f"""aggregate(transform(flatten(flatten(transform(g.parts, p -> p.rings))), v ->
  named_struct('w', 1D, 'x', v.x, 'y', v.y)), {_SUM})"""

ST_CENTROID = f"""
CREATE OR REPLACE TEMPORARY FUNCTION ST_Centroid(g {GEOMETRY_SQL_TYPE})
RETURNS {GEOMETRY_SQL_TYPE}
RETURN get(transform(filter(array({_BY_AREA}, {_BY_LENGTH}, {_BY_POSITION}), c -> c.w <> 0),
  c -> named_struct('type', 'Point',
    'parts', array(named_struct('dim', 0, 'rings', array(array(named_struct('x', c.x / c.w, 'y', c.y / c.w))))),
    'bbox', named_struct('xmin', c.x / c.w, 'ymin', c.y / c.w, 'xmax', c.x / c.w, 'ymax', c.y / c.w))), 0)
"""


def register(spark: SparkSession) -> None:
    """Define the spatial SQL functions in this session."""
    for statement in (ST_AREA, ST_X, ST_Y, ST_CENTROID):
        spark.sql(statement)
    spark.udf.register("ST_GeomFromWKT", spatial_udf.geometry_from_wkt())
    for predicate in spatial_udf.PREDICATES:
        spark.udf.register(f"ST_{predicate.capitalize()}", spatial_udf.predicate(predicate))
