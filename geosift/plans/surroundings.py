"""Places related to each other and to what surrounds them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift import session as S
from geosift.functions import pip
from geosift.operators import layers
from geosift.operators import spatial_join as SJ
from geosift.operators.components import components
from geosift.operators.history import latest_by_key
from geosift.plans.spatial_joins import NEAR_DISTANCE, _points, _routes, points_near_segments
from geosift.sources import collections, tables


def duplicate_place_groups(spark: SparkSession, tables_dir: str, distance: float = NEAR_DISTANCE) -> DataFrame:
    """Current places that are probably one place entered several times: same name, within ``distance``, chained."""
    name = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    stored = layers.materialize(layers.current_points(tables.places(spark, tables_dir), ["name"]).select(
        "place_id", name.alias("name"), "points"))
    return same_name_groups(layers.exploded_points(stored.where("name != ''"), keep=["name"]), distance)


def same_name_groups(points: DataFrame, distance: float) -> DataFrame:
    """(place_id, group_id, group_size) from one row (place_id, name, x, y) per position.

    Cells are so small that all positions in one are within the distance: places of the same name in a cell are
    linked to the first of them, however many there are.  Between cells, positions are compared, but only one link
    is kept for each pair of cells.
    """
    side, cell = distance / 2, ["name", "cx", "cy"]
    placed = points.select("place_id", "name", "x", "y", SJ.cell_of(F.col("x"), side).alias("cx"),
                           SJ.cell_of(F.col("y"), side).alias("cy"))
    first = placed.groupBy(*cell).agg(F.min("place_id").alias("first"))
    placed = S.checkpoint(placed.join(first, cell))
    spots = placed.select(*cell, "first", "x", "y").distinct()
    after = [(dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)]
    moved = spots.select("name", F.col("first").alias("other"), F.col("x").alias("x2"), F.col("y").alias("y2"), F.explode(
        F.array(*[F.struct((F.col("cx") - dx).alias("cx"), (F.col("cy") - dy).alias("cy")) for dx, dy in after])).alias("c")
        ).select("name", "c.cx", "c.cy", "other", "x2", "y2")
    near = spots.join(moved, cell).where((F.col("x") - F.col("x2")) * (F.col("x") - F.col("x2")) + (
        F.col("y") - F.col("y2")) * (F.col("y") - F.col("y2")) <= distance * distance).select("first", "other").distinct()
    groups = components(placed.select("first", F.col("place_id").alias("other")).unionByName(near), "first", "other")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("place_id"), F.col("component").alias("group_id"), "group_size")


def nearest_route_per_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest route of every current place, and its distance."""
    segments = _routes(spark, tables_dir).select("route_id", F.explode(pip.path_segments(F.col("geometry"))).alias("e"))
    return nearest_lines(_points(spark, tables_dir).select("place_id", "x", "y"), segments)


def nearest_lines(points: DataFrame, segments: DataFrame, same: float = 1e-9) -> DataFrame:
    """(place_id, route_id, distance): the nearest of the routes given by ``segments`` (route_id, e) to each place.

    ``points`` has a row per position.  Of routes no more than ``same`` farther than the nearest, the one with the
    smallest id is given; both columns are null if there is no route.  Places look for routes within a reach that
    grows fourfold until all have found one, so most of them are compared with few segments.  The smallest
    distance of a place is found first, and routes are told apart only at that distance, so candidates are never stored.
    """
    segments, waiting = S.checkpoint(segments), S.checkpoint(points)
    if segments.isEmpty():
        return waiting.select("place_id", F.lit(None).cast("long").alias("route_id"),
                              F.lit(None).cast("double").alias("distance")).distinct()
    e = F.col("e")
    box = F.struct(F.least(e["x1"], e["x2"]).alias("xmin"), F.least(e["y1"], e["y2"]).alias("ymin"),
                   F.greatest(e["x1"], e["x2"]).alias("xmax"), F.greatest(e["y1"], e["y2"]).alias("ymax"))
    reach = SJ.choose_cell_size(segments.select(F.struct(box.alias("bbox")).alias("geometry")))
    found = []
    while not found or not waiting.isEmpty():
        at = waiting.select("place_id", "x", "y", SJ.cell_of(F.col("x"), reach).alias("cx"),
                            SJ.cell_of(F.col("y"), reach).alias("cy"))
        cells = S.checkpoint(_cells_within(segments, reach))
        size = cells.count() * 64
        away = F.sqrt(pip.segment_distance2(e, F.col("x"), F.col("y")))
        least = SJ.cell_join(at, "place_id", cells, size).select("place_id", away.alias("distance")).groupBy("place_id").agg(
            F.min("distance").alias("least")).where(F.col("least") <= reach - same)
        known = S.checkpoint(at.join(least, "place_id", "left"))
        found.append(S.checkpoint(SJ.cell_join(known.where("least is not null"), "place_id", cells, size).where(
            away <= F.col("least") + same).groupBy("place_id").agg(F.min("route_id").alias("route_id"), F.min("least").alias("distance"))))
        waiting = known.where("least is null").select("place_id", "x", "y")
        reach *= 4
    return reduce(DataFrame.unionByName, found).withColumn(
        "distance", F.when(F.col("distance") < 1e-12, 0.0).otherwise(F.col("distance")))


def _cells_within(segments: DataFrame, reach: float) -> DataFrame:
    """(route_id, e, cx, cy) for each cell of size ``reach`` with a position within that distance of the segment."""
    e, grown = F.col("e"), reach * 1.000001
    low, high = F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])

    def height(x: Column) -> Column:
        """Where a segment that is not steep passes x, or its end if it does not get there."""
        return e["y1"] + (F.greatest(low, F.least(high, x)) - e["x1"]) * (e["y2"] - e["y1"]) / F.nullif(
            e["x2"] - e["x1"], F.lit(0.0))

    columns = segments.withColumn("cx", F.explode(F.sequence(SJ.cell_of(low - grown, reach), SJ.cell_of(high + grown, reach))))
    # Within a column of cells, only a stretch of a long segment is near.
    ends = height(F.col("cx") * reach - grown), height((F.col("cx") + 1) * reach + grown)
    long = high - low > reach
    bottom = F.when(long, F.least(*ends)).otherwise(F.least(e["y1"], e["y2"]))
    top = F.when(long, F.greatest(*ends)).otherwise(F.greatest(e["y1"], e["y2"]))
    return columns.withColumn("cy", F.explode(F.sequence(SJ.cell_of(bottom - grown, reach), SJ.cell_of(top + grown, reach))))


def places_in_flood_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current places in flood zones of the search service: how many, the shortest return period, the greatest depth."""
    features = collections.load_collection(tables.feature_pages(spark, tables_dir), tables.dataset_docs(spark, tables_dir),
                                           "flood-zones", "flood-zones").where("feature_id is not null")
    zones = layers.usable(layers.materialize(latest_by_key(features, "feature_id", ["fetched_at", "fetch_id", "feature_seq"])
                                             .select("feature_id", "return_period", "depth_m", "geometry")))
    points = _points(spark, tables_dir)
    # Parts of a zone are tested one by one, as they may overlap; its lines and points count as well.
    parts = S.checkpoint(zones.select("feature_id", F.col("geometry.bbox").alias("bbox"), F.posexplode("geometry.parts")).select(
        "feature_id", "pos", F.struct(F.array("col").alias("parts"), "bbox").alias("geometry")))
    areas = parts.where(F.get("geometry.parts", F.lit(0))["dim"] == 2)
    inside = SJ.points_in_polygons(points, "place_id", areas, ["feature_id", "pos"], SJ.choose_cell_size(areas))
    ring = F.get("geometry.parts", F.lit(0))["rings"][0]
    lines = parts.where(F.get("geometry.parts", F.lit(0))["dim"] < 2).select("feature_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))), lambda i: F.struct(
            ring[i - 1]["x"].alias("x1"), ring[i - 1]["y"].alias("y1"),
            F.coalesce(F.get(ring, i), ring[i - 1])["x"].alias("x2"), F.coalesce(F.get(ring, i), ring[i - 1])["y"].alias("y2")))).alias("e"))
    hits = inside.select("place_id", "feature_id").unionByName(
        points_near_segments(points, lines, "feature_id", 0.0).select("place_id", "feature_id")).distinct()
    return hits.join(zones.drop("geometry"), "feature_id").groupBy("place_id").agg(
        F.count("*").alias("n_zones"), F.min("return_period").alias("shortest_return_period"),
        F.max("depth_m").alias("max_depth_m"))
