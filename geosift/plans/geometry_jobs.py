"""Geometry column jobs: parsing, export, measures, quality checks and layouts.

All of them are projections or aggregates of built-in expressions over the
area and place tables, so they run inside whole-stage code generation with no
Python stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift import session as S
from geosift.functions import geometry as G
from geosift.operators import history, layers
from geosift.plans.fetch_log import write_table
from geosift.sources import tables


def _areas(spark, tables_dir):
    return tables.admin_areas(spark, tables_dir)


def _places(spark, tables_dir):
    return tables.places(spark, tables_dir)


# Reference SQL (DuckDB or Spark) over views named after the tables.
LATEST_AREAS_SQL = """
SELECT area_id, name, admin_level, parent_id, region_code, population, score, active, updated_at, geom_wkt,
       bbox_xmin, bbox_ymin, bbox_xmax, bbox_ymax
FROM (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY updated_at DESC) AS rn FROM admin_areas) t
WHERE rn = 1
"""

LATEST_PLACES_SQL = """
SELECT place_id, area_id, category, name, geom_json, observed_at, ingested_at, rating, visits, tags
FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY observed_at DESC, ingested_at DESC) AS rn
      FROM places) t
WHERE rn = 1
"""

FEATURE_LIMIT_SQL = f"""
SELECT area_id, name FROM ({LATEST_AREAS_SQL}) c ORDER BY area_id LIMIT 10
"""

BBOX_FILTER_SQL = f"""
SELECT area_id, bbox_xmax, bbox_ymin FROM ({LATEST_AREAS_SQL}) c
WHERE bbox_xmax > 10.0625 AND bbox_ymin < 30.0625
"""

GRID_DENSITY_SQL = f"""
WITH cur AS ({LATEST_PLACES_SQL}),
pts AS (
  SELECT CAST(json_extract(geom_json, '$.coordinates[0]') AS DOUBLE) AS x,
         CAST(json_extract(geom_json, '$.coordinates[1]') AS DOUBLE) AS y
  FROM cur
  WHERE json_valid(geom_json)
    AND json_extract_string(geom_json, '$.type') = 'Point'
    AND json_type(geom_json, '$.coordinates') = 'ARRAY'
    AND json_array_length(geom_json, '$.coordinates') >= 2
    AND json_type(geom_json, '$.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(geom_json, '$.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
SELECT CAST(floor(x * 64) AS INTEGER) AS cell_x, CAST(floor(y * 64) AS INTEGER) AS cell_y, count(*) AS n
FROM pts GROUP BY 1, 2
"""


def latest_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current areas table: the latest version of every area, upserted into a written table."""
    cur = history.upsert_latest(None, _areas(spark, tables_dir), "area_id", ["updated_at"])
    return write_table(cur, f"{S.job_dir(spark, 'latest_areas')}/current")


def latest_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current places table: the latest observation of every place, upserted into a written table."""
    cur = history.upsert_latest(None, _places(spark, tables_dir), "place_id", ["observed_at", "ingested_at"])
    return write_table(cur, f"{S.job_dir(spark, 'latest_places')}/current")


def feature_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten current areas with the smallest area_id (a top-k, so each task keeps ten)."""
    cur = history.latest_areas_of(_areas(spark, tables_dir).select("area_id", "updated_at", "name"))
    return cur.select("area_id", "name").orderBy("area_id").limit(10)


def bbox_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current areas whose stored bbox_xmax > 10.0625 and bbox_ymin < 30.0625 (stored values, as given)."""
    cur = history.latest_areas_of(_areas(spark, tables_dir).select("area_id", "updated_at", "bbox_xmax", "bbox_ymin"))
    return (cur.where((F.col("bbox_xmax") > 10.0625) & (F.col("bbox_ymin") < 30.0625))
               .select("area_id", "bbox_xmax", "bbox_ymin"))


def area_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current areas whose planar area exceeds 0.0002."""
    cur = layers.current_areas(_areas(spark, tables_dir), [])
    return cur.where(G.area("geometry") > 0.0002).agg(F.count("*").alias("n"))


def geojson_to_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place row's GeoJSON parsed: type, number of positions and the first position."""
    df = layers.with_geometry(_places(spark, tables_dir), "geom_json", fmt="geojson")
    pts = layers.point_set()
    first = F.get(pts, 0)
    return df.select("place_id", "observed_at", F.when(pts.isNotNull(), F.col("geometry.type")).alias("geometry_type"),
                     F.when(pts.isNotNull(), F.size(pts)).cast("int").alias("n_points"),
                     first["x"].alias("x"), first["y"].alias("y"))


def wkt_to_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area row's WKT parsed: type, polygon/ring/vertex counts and vertex extent."""
    df = layers.with_geometry(_areas(spark, tables_dir), "geom_wkt")
    n = G.counts("geometry")
    return df.select("area_id", "updated_at", F.col("geometry.type").alias("geometry_type"),
                     n["n_parts"].alias("n_parts"), n["n_rings"].alias("n_rings"),
                     n["n_vertices"].alias("n_vertices"),
                     F.col("geometry.bbox.xmin").alias("xmin"), F.col("geometry.bbox.ymin").alias("ymin"),
                     F.col("geometry.bbox.xmax").alias("xmax"), F.col("geometry.bbox.ymax").alias("ymax"))


def geometry_to_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GeoJSON text of every current area's geometry, types, holes and vertex order kept."""
    cur = layers.current_areas(_areas(spark, tables_dir), [])
    return cur.select("area_id", G.to_geojson("geometry").alias("geojson"))


def geometry_to_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WKT text of every place row's point geometry."""
    df = layers.with_geometry(_places(spark, tables_dir), "geom_json", fmt="geojson")
    g = F.when(F.col("geometry.type").isin("Point", "MultiPoint"), F.col("geometry"))
    return df.select("place_id", "observed_at", G.to_wkt(g).alias("wkt"))


def geometry_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar area of every area row's geometry."""
    df = layers.with_geometry(_areas(spark, tables_dir), "geom_wkt")
    return df.select("area_id", "updated_at", G.area("geometry").alias("area"))


def geometry_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre of mass of every current area's geometry."""
    cur = layers.current_areas(_areas(spark, tables_dir), [])
    c = G.centroid("geometry")
    return cur.select("area_id", c["x"].alias("cx"), c["y"].alias("cy"))


def geometry_reason(geom_text: str = "geom_wkt", geom: str = "geometry"):
    """Why a geometry cannot be used: 'missing', 'empty', 'unreadable', or null when usable."""
    return (F.when(F.col(geom_text).isNull(), F.lit("missing"))
             .when(F.col(geom).isNull(), F.lit("unreadable"))
             .when(F.size(F.col(f"{geom}.parts")) == 0, F.lit("empty")))


def invalid_geometry_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split area rows into a clean table and a quarantine with the reason; returns the quarantine."""
    df = layers.with_geometry(_areas(spark, tables_dir), "geom_wkt")
    df = df.withColumn("reason", geometry_reason())
    out = S.job_dir(spark, "invalid_geometry_quarantine")
    clean = df.where(F.col("reason").isNull()).drop("reason", "geometry")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine = df.where(F.col("reason").isNotNull()).select("area_id", "updated_at", "reason")
    return write_table(quarantine, f"{out}/quarantine")


def bbox_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bbox columns of each current area compared with its geometry's box."""
    cur = layers.current_areas(_areas(spark, tables_dir), ["bbox_xmin", "bbox_ymin", "bbox_xmax", "bbox_ymax"])
    b = F.col("geometry.bbox")
    stored = ["bbox_xmin", "bbox_ymin", "bbox_xmax", "bbox_ymax"]
    status = (F.when(b.isNull(), F.lit("no_geometry"))
               .when(F.greatest(*[F.col(c).isNull() for c in stored]), F.lit("no_bbox"))
               .when((F.col("bbox_xmin") == b["xmin"]) & (F.col("bbox_ymin") == b["ymin"]) &
                     (F.col("bbox_xmax") == b["xmax"]) & (F.col("bbox_ymax") == b["ymax"]), F.lit("match"))
               .otherwise(F.lit("mismatch")))
    return cur.select("area_id", status.alias("status"), b["xmin"].alias("xmin"), b["ymin"].alias("ymin"),
                      b["xmax"].alias("xmax"), b["ymax"].alias("ymax"))


AREA_PROJECTION_SQL = ("SELECT area_id, name, admin_level, ST_Area(geometry) AS area "
                       "FROM current_areas WHERE admin_level = 3")


def sql_area_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current areas registered as a view; level-3 rows and their planar area selected in SQL."""
    from geosift.functions import sql as SQL
    SQL.register(spark)
    cur = layers.current_areas(_areas(spark, tables_dir), ["name", "admin_level"])
    cur.select("area_id", "name", "admin_level", "geometry").createOrReplaceTempView("current_areas")
    return spark.sql(AREA_PROJECTION_SQL)


def single_points(places: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Current places whose geometry is one readable GeoJSON Point, with x and y.

    Only ``cols`` (plus the key, version times and geometry text) go through
    the version merge, since the merge's row struct cannot be pruned later.
    """
    keep = list(dict.fromkeys(["place_id", "observed_at", "ingested_at", "geom_json", *(cols or [])]))
    cur = layers.with_geometry(history.latest_places_of(places.select(*keep)), "geom_json", fmt="geojson")
    pt = F.col("geometry.parts")[0]["rings"][0][0]
    return (cur.where(F.col("geometry.type") == "Point")
               .withColumn("x", pt["x"]).withColumn("y", pt["y"]))


def grid_density(spark: SparkSession, tables_dir: str, cells_per_unit: int = 64) -> DataFrame:
    """Current places per fine grid cell (1/64 unit), aggregated map-side before the shuffle."""
    pts = single_points(_places(spark, tables_dir), [])
    return (pts.select(F.floor(F.col("x") * cells_per_unit).cast("int").alias("cell_x"),
                       F.floor(F.col("y") * cells_per_unit).cast("int").alias("cell_y"))
               .groupBy("cell_x", "cell_y").agg(F.count("*").alias("n")))


def clustered_feature_write(spark: SparkSession, tables_dir: str, cell_size: float = 0.125) -> DataFrame:
    """Current single-point places written clustered by grid cell, read back and cached.

    Rows are range-partitioned on (cell_x, cell_y, y, x), so a busy cell spreads
    over several files, and sorted within files, so Parquet min/max
    statistics on cell_x, cell_y, x and y let later window queries skip row
    groups.
    """
    pts = single_points(_places(spark, tables_dir), ["category"])
    out = pts.select("place_id", "x", "y",
                     F.floor(F.col("x") / cell_size).cast("int").alias("cell_x"),
                     F.floor(F.col("y") / cell_size).cast("int").alias("cell_y"), "category")
    n = max(1, spark.sparkContext.defaultParallelism)
    clustered = (out.repartitionByRange(n, "cell_x", "cell_y", "y", "x")
                    .sortWithinPartitions("cell_x", "cell_y", "y", "x"))
    table = write_table(clustered, f"{S.job_dir(spark, 'clustered_feature_write')}/points")
    return table.cache()


def approx_bbox_extent_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5/0.9/0.99 quantiles of current area widths and heights (for sizing a join grid)."""
    cur = layers.usable(layers.current_areas(_areas(spark, tables_dir), []))
    b = F.col("geometry.bbox")
    qs = [0.5, 0.9, 0.99]
    agg = cur.agg(F.percentile_approx(b["xmax"] - b["xmin"], qs, 10000).alias("width"),
                  F.percentile_approx(b["ymax"] - b["ymin"], qs, 10000).alias("height"))
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(q).alias("q"), F.col(m)[i].alias("value"))
                     for m in ("width", "height") for i, q in enumerate(qs)])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def approx_distinct_places_per_area(spark: SparkSession, tables_dir: str, exact_below: int = 200) -> DataFrame:
    """Distinct places declared per area: a HyperLogLog sketch, made exact for small areas.

    The sketch aggregates map-side in fixed memory however hot an area is;
    areas whose estimate is small are recounted exactly, which costs little
    because their rows are few.
    """
    p = _places(spark, tables_dir).where(F.col("area_id").isNotNull()).select("area_id", "place_id")
    est = p.groupBy("area_id").agg(F.approx_count_distinct("place_id", 0.01).alias("est"))
    small = est.where(F.col("est") < exact_below).select("area_id")
    exact = (p.join(small, "area_id", "left_semi").dropDuplicates(["area_id", "place_id"])
              .groupBy("area_id").agg(F.count("*").alias("exact")))
    return (est.join(exact, "area_id", "left")
               .select("area_id", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("approx_places")))


BUFFER_DISTANCE = 0.0009765625


def geometry_buffer(spark: SparkSession, tables_dir: str, distance: float = BUFFER_DISTANCE) -> DataFrame:
    """Area of the region within ``distance`` of every current level-3 area with usable geometry."""
    from geosift.functions import spatial_udf as SU
    cur = layers.current_areas(_areas(spark, tables_dir), ["admin_level"])
    usable = layers.usable(layers.materialize(cur.where(F.col("admin_level") == 3).select("area_id", "geometry")))
    return usable.select("area_id", SU.buffer_area(F.col("geometry"), distance).alias("buffer_area"))


PAGE_SIZE = 500


def ranked(df: DataFrame, order_col: str, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based global rank by ``order_col`` without moving all rows into one task.

    Rows are range-partitioned and sorted, materialized (so the partitioning
    is fixed), each partition's row count is read (one small row per
    partition), and the rank is the partition's offset plus the row's
    position in its partition.
    """
    spark = df.sparkSession
    n = max(1, spark.sparkContext.defaultParallelism)
    sorted_df = (df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_local", F.monotonically_increasing_id()))
    sorted_df = S.checkpoint(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_local").alias("_first")).collect()
    offsets, total = [], 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], total, r["_first"]))
        total += r["_n"]
    off = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    return (sorted_df.join(F.broadcast(off), "_pid")
                     .withColumn(rank_col, F.col("_offset") + (F.col("_local") - F.col("_first")) + 1)
                     .drop("_pid", "_local", "_offset", "_first"))


def geojson_feature_export(spark: SparkSession, tables_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Current areas written as GeoJSON FeatureCollection pages of ``page_size`` linked by next links.

    One file per page (a ``page_no=N`` folder each); returns one row per page
    read back from the written files: page_no, n_features, first and last
    area_id, has_next.
    """
    cur = layers.current_areas(_areas(spark, tables_dir), ["name", "admin_level"])
    feats = ranked(cur.select("area_id", "name", "admin_level", G.to_geojson("geometry").alias("gj")), "area_id")
    feature = F.concat(F.lit('{"type":"Feature","id":'), F.col("area_id").cast("string"),
                       F.lit(',"geometry":'), F.coalesce(F.col("gj"), F.lit("null")),
                       F.lit(',"properties":'), F.to_json(F.struct("name", "admin_level"), {"ignoreNullFields": "false"}), F.lit("}"))
    page_no = ((F.col("rank") - 1) / page_size).cast("long") + 1
    total = feats.count()
    n_pages = (total + page_size - 1) // page_size
    pages = (feats.select(page_no.alias("page_no"), F.struct("rank", feature.alias("f")).alias("x"))
                  .groupBy("page_no").agg(F.array_sort(F.collect_list("x")).alias("xs")))
    link = F.when(F.col("page_no") < n_pages, F.concat(
        F.lit(',"links":[{"rel":"next","href":"page_no='), (F.col("page_no") + 1).cast("string"),
        F.lit('","title":"Next page"}]'))).otherwise(F.lit(""))
    body = F.concat(F.lit('{"type":"FeatureCollection","features":['),
                    F.array_join(F.transform("xs", lambda x: x["f"]), ","), F.lit("]"), link, F.lit("}"))
    out = f"{S.job_dir(spark, 'geojson_feature_export')}/pages"
    pages.select("page_no", body.alias("value")).write.mode("overwrite").partitionBy("page_no").text(out)
    back = spark.read.text(out)
    page = F.from_json("value", "struct<features:array<struct<id:long>>,links:array<struct<rel:string,href:string>>>")
    return back.select(F.col("page_no").cast("int").alias("page_no"), page.alias("p")).select(
        "page_no", F.size("p.features").cast("int").alias("n_features"),
        F.array_min(F.transform("p.features", lambda f: f["id"])).alias("first_area_id"),
        F.array_max(F.transform("p.features", lambda f: f["id"])).alias("last_area_id"),
        F.exists(F.coalesce("p.links", F.array()), lambda l: l["rel"] == "next").alias("has_next"))
