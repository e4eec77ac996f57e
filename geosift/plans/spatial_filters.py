"""Spatial filters of current areas and routes against a query shape.

Every filter is two steps: a bounding-box test on the parsed geometry (a
top-level conjunct, cheap, inside the JVM), then the exact DE-9IM test on
the rows that pass.  Tests against a point shape are built-in ray casts over
the area's own edges; tests between two extended shapes use the exact
topology UDF.  Attribute conditions stay as separate conjuncts, so every
condition of a query is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.functions import pip, sql
from geosift.functions import spatial_udf as SU
from geosift.operators import layers, shapes
from geosift.operators import spatial_join as SJ
from geosift.operators.filters import Contains
from geosift.sources import tables


def _areas(spark, tables_dir) -> DataFrame:
    """Current areas with parsed geometry (only the columns the filters need)."""
    cur = layers.current_areas(tables.admin_areas(spark, tables_dir), ["name", "admin_level"])
    return cur.select("area_id", "name", "admin_level", "geometry")


def _shape(spark, tables_dir, label) -> shapes.Shape:
    return shapes.shape_by_label(tables.query_shapes(spark, tables_dir), label)


def filter_by_shape(df: DataFrame, shape: shapes.Shape, predicate: str, geom: str = "geometry") -> DataFrame:
    """Rows whose geometry satisfies ``predicate`` (row relative to shape), after a box prefilter.

    ``predicate`` is a field of the relation struct: intersects, contains
    (the row contains the shape), within, overlaps, touches, crosses.
    Null or unreadable geometry drops the row; an empty one never matches.
    """
    g = F.col(geom)
    if predicate in ("intersects", "contains", "touches", "overlaps", "crosses"):
        pre = df.where(shape.bbox_filter(g))
    elif predicate == "within":
        xmin, ymin, xmax, ymax = shape.bbox
        b = g["bbox"]
        pre = df.where((b["xmin"] >= xmin) & (b["xmax"] <= xmax) & (b["ymin"] >= ymin) & (b["ymax"] <= ymax))
    else:
        raise ValueError(predicate)
    if predicate == "intersects":
        return pre.where(shape.intersects(g))
    if shape.kind == "point" and predicate == "contains":
        x, y = shape.point()
        loc = pip.location(pip.polygon_edges(g), F.lit(x), F.lit(y))
        test = (loc == "interior") if predicate == "contains" else (loc != "exterior")
        return pre.where(test)
    # The exact test runs in Python on the few rows the box test keeps; they are
    # materialized first so the UDF reads a stored geometry column.
    pre = layers.materialize(pre)
    rel = SU.relate_to(g, shape.parts)
    return pre.withColumn("_rel", rel).where(F.col("_rel")[predicate]).drop("_rel")


def flagship_window_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-3 areas intersecting the 'central window': spatial and attribute conditions together."""
    areas = _areas(spark, tables_dir).where(F.col("admin_level") == 3)
    hit = filter_by_shape(areas, _shape(spark, tables_dir, "central window"), "intersects")
    return hit.select("area_id", "name", "admin_level")


def point_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas containing the 'cell interior point' whose name contains 'a' (case-sensitive, literal)."""
    areas = _areas(spark, tables_dir).where(Contains("name", "a").column())
    hit = filter_by_shape(areas, _shape(spark, tables_dir, "cell interior point"), "contains")
    return hit.select("area_id", "name", "admin_level")


def spatial_intersects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current areas of any level sharing a point with the 'offset window'."""
    hit = filter_by_shape(_areas(spark, tables_dir), _shape(spark, tables_dir, "offset window"), "intersects")
    return hit.select("area_id", "admin_level")


def spatial_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current areas containing the 'cell edge point' in their interior (boundary points are not contained)."""
    hit = filter_by_shape(_areas(spark, tables_dir), _shape(spark, tables_dir, "cell edge point"), "contains")
    return hit.select("area_id", "admin_level")


def spatial_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current areas lying within the 'holed window' (its hole is exterior)."""
    hit = filter_by_shape(_areas(spark, tables_dir), _shape(spark, tables_dir, "holed window"), "within")
    return hit.select("area_id", "admin_level")


def spatial_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current areas overlapping the 'triangle' query polygon."""
    hit = filter_by_shape(_areas(spark, tables_dir), _shape(spark, tables_dir, "triangle"), "overlaps")
    return hit.select("area_id", "admin_level")


def spatial_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current areas touching the 'cell-aligned square' only on boundaries."""
    hit = filter_by_shape(_areas(spark, tables_dir), _shape(spark, tables_dir, "cell-aligned square"), "touches")
    return hit.select("area_id", "admin_level")


def spatial_crosses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes crossing the 'central window': partly in its interior and partly outside."""
    routes = layers.with_geometry(tables.routes(spark, tables_dir), "geom_wkt").select("route_id", "kind", "geometry")
    hit = filter_by_shape(routes, _shape(spark, tables_dir, "central window"), "crosses")
    return hit.select("route_id", "kind")


def shape_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query shape: current areas intersecting it, containing it and lying within it."""
    areas = layers.materialize(_areas(spark, tables_dir).select("area_id", "geometry"))
    shp = layers.materialize(layers.with_geometry(tables.query_shapes(spark, tables_dir), "geom_wkt")
                             .select("shape_id", "label", "geometry"))
    rel = SJ.related_pairs(areas, shp, "area_id", "shape_id").withColumnRenamed("relation", "r")
    counts = rel.groupBy("shape_id").agg(
        F.count_if(F.col("r.intersects")).alias("n_intersects"),
        F.count_if(F.col("r.contains")).alias("n_contains"),
        F.count_if(F.col("r.within")).alias("n_within"))
    zero = F.lit(0).cast("long")
    return (shp.select("shape_id", "label").join(counts, "shape_id", "left")
               .select("shape_id", "label", F.coalesce("n_intersects", zero).alias("n_intersects"),
                       F.coalesce("n_contains", zero).alias("n_contains"),
                       F.coalesce("n_within", zero).alias("n_within")))


SHAPES_SQL = "SELECT shape_id, ST_GeomFromWKT(geom_wkt) AS geometry FROM query_shapes"
SHAPE_RELATIONS_SQL = """
SELECT shape_id, area_id,
       ST_Contains(left_geometry, right_geometry) AS contains, ST_Within(left_geometry, right_geometry) AS within,
       ST_Overlaps(left_geometry, right_geometry) AS overlaps, ST_Touches(left_geometry, right_geometry) AS touches,
       ST_Crosses(left_geometry, right_geometry) AS crosses
FROM areas_near_shapes WHERE ST_Intersects(left_geometry, right_geometry)
"""


def sql_shape_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every current area relates to each query shape it meets, told in SQL over a view of close pairs."""
    sql.register(spark)
    tables.query_shapes(spark, tables_dir).createOrReplaceTempView("query_shapes")
    shp = layers.materialize(spark.sql(SHAPES_SQL))
    areas = layers.materialize(_areas(spark, tables_dir).select("area_id", "geometry"))
    SJ.box_matches(areas, shp, "area_id", "shape_id").createOrReplaceTempView("areas_near_shapes")
    return spark.sql(SHAPE_RELATIONS_SQL)


def window_filtered_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """admin-units features intersecting the 'offset window': box sent to the source, exact test re-applied."""
    from geosift.sources import collections

    shape = _shape(spark, tables_dir, "offset window")
    xmin, ymin, xmax, ymax = shape.bbox

    def exact(df, geom):
        return filter_by_shape(df, shape, "intersects", geom="geometry")

    typed = collections.load_collection(
        tables.feature_pages(spark, tables_dir), tables.dataset_docs(spark, tables_dir),
        "admin-units", "admin-units",
        intersects={"xmin": xmin, "ymin": ymin, "xmax": xmax, "ymax": ymax, "test": exact})
    return typed.select("scan_id", "page_seq", "feature_seq", F.col("geometry.type").alias("geometry_type"))
