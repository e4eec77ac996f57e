"""Distributed spatial joins on a uniform grid.

Both sides are keyed by grid cells and joined on the cell, so the join is an
equi-join that Spark shuffles (or broadcasts) like any other; the exact test
then runs on candidate pairs only.

* Point-in-polygon joins index each polygon by the cells of its bounding box.
  Each (polygon, cell) row carries only the polygon edges that lie in the
  cell's grid row and reach the cell or beyond it to the right: that is all a
  ray cast from a point of the cell towards +x can meet.  The exact test is a
  built-in ``aggregate`` over that short list, so no Python runs.

* ``box_matches`` and ``related_pairs`` join any two feature tables.  Every box is
  kept in the few cells that are about its own size, and looked for in those of
  the larger boxes' sizes, so no feature is cut into many cells.  A pair counts
  only in the cell that holds the lower-left corner of the boxes' intersection, so
  one met in several cells is emitted once without a ``distinct``.

A cell can be very hot (one busy area can hold a third of all points).  Rows are
counted per cell first: a cell with many is split by a hash of their ids, and the
rows of the other side are repeated for each share.  The polygon side is
broadcast instead when its measured size is below a bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosift import session as S
from geosift.functions import pip
from geosift.functions import spatial_udf as SU

SHARE_ROWS = 200_000
BROADCAST_BYTES = 64 * 1024 * 1024


def cell_of(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def choose_cell_size(polys: DataFrame, geom: str = "geometry", quantile: float = 0.5) -> float:
    """A power-of-two cell size near the median box extent of the polygons (one small aggregate)."""
    b = F.col(f"{geom}.bbox")
    ext = F.greatest(b["xmax"] - b["xmin"], b["ymax"] - b["ymin"])
    row = polys.where(b.isNotNull()).agg(F.percentile_approx(ext, quantile, 1000).alias("m")).collect()[0]
    m = row["m"]
    if not m or m <= 0:
        return 2.0 ** -6
    return 2.0 ** round(math.log2(m))


def polygon_cells(polys: DataFrame, id_cols: list[str], cell: float, geom: str = "geometry") -> DataFrame:
    """(ids..., cx, cy, edges) for every grid cell of each polygon's box that has edges at or right of it."""
    g = F.col(geom)
    b = g["bbox"]
    base = polys.where(b.isNotNull()).select(*id_cols, pip.polygon_edges(g).alias("_edges"),
                                              cell_of(b["xmin"], cell).alias("_cx0"),
                                              cell_of(b["xmax"], cell).alias("_cx1"),
                                              cell_of(b["ymin"], cell).alias("_cy0"),
                                              cell_of(b["ymax"], cell).alias("_cy1"))
    edges = (base.select(*id_cols, F.explode("_edges").alias("e"))
                 .select(*id_cols, "e",
                         F.explode(F.sequence(cell_of(F.least("e.y1", "e.y2"), cell),
                                              cell_of(F.greatest("e.y1", "e.y2"), cell))).alias("cy")))
    cells = (base.select(*id_cols, F.explode(F.sequence("_cx0", "_cx1")).alias("cx"), "_cy0", "_cy1")
                 .select(*id_cols, "cx", F.explode(F.sequence("_cy0", "_cy1")).alias("cy")))
    joined = cells.join(edges, [*id_cols, "cy"]).where(
        F.greatest(F.col("e.x1"), F.col("e.x2")) >= F.col("cx") * F.lit(cell))
    return joined.groupBy(*id_cols, "cx", "cy").agg(F.collect_list("e").alias("edges"))


def cell_join(points: DataFrame, point_id: str, cells: DataFrame, est_bytes: int,
              broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join point rows to indexed cell rows on (cx, cy), safe for a hot cell.

    ``cells`` is the small side (an index built from polygons or segments).
    Below ``broadcast_bytes`` it is broadcast, so points are not shuffled at
    all; above it, both sides are shuffled and hot cells are split.
    """
    if est_bytes <= broadcast_bytes:
        return points.join(F.broadcast(cells), ["cx", "cy"])
    return split_join(points, point_id, cells, ["cx", "cy"])


def split_join(many: DataFrame, many_id: str, few: DataFrame, keys: list[str], share_rows: int = SHARE_ROWS) -> DataFrame:
    """Equi-join in which a key with over ``share_rows`` rows in ``many`` is split into shares of about that size.

    The list of such keys is broadcast; it has at most one row for every ``share_rows`` rows.
    """
    hot = S.checkpoint(many.groupBy(*keys).count().where(F.col("count") > share_rows).select(
        *keys, F.ceil(F.col("count") / share_rows).alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))
    many = many.join(F.broadcast(hot), keys, "left").withColumn("_share", F.pmod(F.xxhash64(many_id), shares))
    few = few.join(F.broadcast(hot), keys, "left").withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    return many.drop("_shares").join(few.drop("_shares"), [*keys, "_share"]).drop("_share")


def _size_bytes(cells: DataFrame) -> int:
    row = cells.agg(F.count("*").alias("n"), F.sum(F.size("edges")).alias("e")).collect()[0]
    return int((row["n"] or 0) * 48 + (row["e"] or 0) * 40)


def points_in_polygons(points: DataFrame, point_id: str, polys: DataFrame, poly_ids: list[str],
                       cell: float, boundary: bool = True,
                       broadcast_bytes: int = BROADCAST_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Pairs (point id, polygon ids..., location) where a point lies in a polygon.

    ``points`` has columns point_id, x, y (one row per position).  With
    ``boundary`` true, boundary points count (intersects); otherwise only
    interior points (contains).  Rows repeat when several positions of one
    point id match; callers deduplicate when ids can have several positions.
    """
    keep = keep or []
    cells = S.checkpoint(polygon_cells(polys, poly_ids, cell))
    pts = points.select(point_id, *keep, "x", "y", cell_of(F.col("x"), cell).alias("cx"),
                        cell_of(F.col("y"), cell).alias("cy"))
    cand = cell_join(pts, point_id, cells, _size_bytes(cells), broadcast_bytes)
    loc = pip.location(F.col("edges"), F.col("x"), F.col("y"))
    inside = (loc != "exterior") if boundary else (loc == "interior")
    return cand.select(point_id, *keep, *poly_ids, loc.alias("location")).where(inside)


def box_cells(df: DataFrame, cell: float, geom: str = "geometry", grow: float = 0.0) -> DataFrame:
    """Explode each row into the grid cells of its (optionally grown) bounding box."""
    b = F.col(f"{geom}.bbox")
    return (df.where(b.isNotNull())
              .withColumn("_bx0", b["xmin"] - grow).withColumn("_by0", b["ymin"] - grow)
              .withColumn("_bx1", b["xmax"] + grow).withColumn("_by1", b["ymax"] + grow)
              .withColumn("cx", F.explode(F.sequence(cell_of(F.col("_bx0"), cell), cell_of(F.col("_bx1"), cell))))
              .withColumn("cy", F.explode(F.sequence(cell_of(F.col("_by0"), cell), cell_of(F.col("_by1"), cell)))))


def matching_boxes(left: DataFrame, right: DataFrame, wanted: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """(_a, _b): the ``row`` of every two rows of ``left`` and ``right`` whose ``box`` meet and that are ``wanted``."""
    a, b = (S.checkpoint(df.select(F.col("row").alias(name), _level(F.col("box")).alias("level"), F.col("box").alias(f"{name}_box")))
            for df, name in ((left, "_a"), (right, "_b")))
    levels_a, levels_b = a.select("level").distinct(), b.select("level").distinct()
    # A pair meets in cells of the larger box's size; of equal sizes, the left one is taken as the larger.
    larger_left = split_join(_level_cells(b, "_b", levels_a, F.col("at") >= F.col("level")), "_b",
                             _level_cells(a, "_a"), ["at", "cx", "cy"])
    larger_right = split_join(_level_cells(a, "_a", levels_b, F.col("at") > F.col("level")), "_a",
                              _level_cells(b, "_b"), ["at", "cx", "cy"])
    p, q, size = F.col("_a_box"), F.col("_b_box"), F.pow(F.lit(2.0), "at")
    # Boxes can share several cells: the one with the lower-left corner of what they share counts.
    return larger_left.unionByName(larger_right).where(
        (p["xmin"] <= q["xmax"]) & (p["xmax"] >= q["xmin"]) & (p["ymin"] <= q["ymax"]) & (p["ymax"] >= q["ymin"]) &
        (F.floor(F.greatest(p["xmin"], q["xmin"]) / size) == F.col("cx")) &
        (F.floor(F.greatest(p["ymin"], q["ymin"]) / size) == F.col("cy")) &
        (wanted(F.col("_a"), F.col("_b")) if wanted else F.lit(True))).select("_a", "_b")


def box_matches(left: DataFrame, right: DataFrame, left_id: str, right_id: str, geom: str = "geometry",
                ordered: bool = False) -> DataFrame:
    """(left_id, right_id, left_geometry, right_geometry) of every pair of features whose boxes meet, stored.

    Ids must be unique in their table and have different names; null, unreadable and empty geometries match
    nothing.  ``ordered`` keeps only pairs whose left id is the smaller, for joining a table with itself.  Only
    ids and boxes are shuffled to find the pairs.
    """
    boxes = [df.where(F.col(f"{geom}.bbox").isNotNull()).select(F.col(key).alias("row"), F.col(f"{geom}.bbox").alias("box"))
             for df, key in ((left, left_id), (right, right_id))]
    pairs = matching_boxes(*boxes, (lambda a, b: a < b) if ordered else None)
    lefts = left.select(F.col(left_id).alias("_a"), F.col(geom).alias("left_geometry"))
    rights = right.select(F.col(right_id).alias("_b"), F.col(geom).alias("right_geometry"))
    return S.checkpoint(pairs.join(lefts, "_a").join(rights, "_b").select(
        F.col("_a").alias(left_id), F.col("_b").alias(right_id), "left_geometry", "right_geometry"))


def related_pairs(left: DataFrame, right: DataFrame, left_id: str, right_id: str, geom: str = "geometry",
                  ordered: bool = False) -> DataFrame:
    """(left_id, right_id, relation) of every pair of features that share a point, whatever their types.

    ``relation`` has the standard predicates of the left geometry relative to the right one.  Ids and ``ordered``
    are as in ``box_matches``.
    """
    pairs = box_matches(left, right, left_id, right_id, geom, ordered)
    relation = SU.relate_pair(F.col("left_geometry"), F.col("right_geometry"))
    return pairs.select(left_id, right_id, relation.alias("relation")).where("relation.intersects")


def spatial_join(left: DataFrame, right: DataFrame, left_id: str, right_id: str, predicate: str = "intersects",
                 geom: str = "geometry") -> DataFrame:
    """(left_id, right_id) of the pairs for which ``predicate`` holds: intersects, contains, within, overlaps,
    touches or crosses, of the left feature relative to the right one.  See ``related_pairs``."""
    if predicate not in SU.PREDICATES:
        raise ValueError(f"unknown predicate {predicate}")
    return related_pairs(left, right, left_id, right_id, geom).where(F.col("relation")[predicate]).select(left_id, right_id)


def _level(box: Column) -> Column:
    """The power of two that a box's longer side does not exceed; points have the level of very small boxes."""
    side = F.greatest(box["xmax"] - box["xmin"], box["ymax"] - box["ymin"])
    return F.when(side > 2.0 ** -20, F.ceil(F.log2(side))).otherwise(-20).cast("int")


def _level_cells(boxes: DataFrame, name: str, levels: DataFrame | None = None, wanted: Column | None = None) -> DataFrame:
    """Each box in the cells it meets, of its own level or of those ``levels`` that are ``wanted``."""
    if levels is None:
        boxes = boxes.withColumn("at", F.col("level"))
    else:  # there are at most about 2000 levels, as many as exponents of a double
        boxes = boxes.join(F.broadcast(levels.withColumnRenamed("level", "at")), wanted)
    box, size = F.col(f"{name}_box"), F.pow(F.lit(2.0), "at")
    cells = lambda low, high: F.explode(F.sequence(F.floor(box[low] / size), F.floor(box[high] / size)))
    return boxes.withColumn("cx", cells("xmin", "xmax")).withColumn("cy", cells("ymin", "ymax")).drop("level")
