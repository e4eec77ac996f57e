"""Streaming jobs over place observations.

* ``upsert_places``: keeps the current row per place as Spark state
  (a streaming ``max_by`` aggregation); every batch's changed rows go to a
  change log whose merge is the current table.
* ``hourly_counts``: counts observations per UTC hour and category, dropping
  rows that arrive more than two hours after they were observed; exact
  repeats are removed with watermark-bounded state.
* ``geofence_counts``: per polygon query shape and UTC day, the distinct
  places seen inside it; the per-day de-duplication state is bounded by a
  watermark on the day.

Each job resumes from its checkpoint after a stop without losing or
doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geosift.functions import pip
from geosift.operators import layers
from geosift.operators.shapes import Shape
from geosift.streaming.changelog import ChangeLog, foreach_changelog, run_to_end

LATE_AFTER = "2 hours"
UPSERT_COLUMNS = ["place_id", "observed_at", "category", "rating", "geom_json"]


def upsert_places(stream: DataFrame, out_dir: str) -> ChangeLog:
    """Maintain the current place table from a stream of place rows."""
    cols = [c for c in stream.columns]
    latest = (stream.groupBy("place_id")
                    .agg(F.max_by(F.struct(*cols), F.struct("observed_at", "ingested_at")).alias("r"))
                    .select("r.*"))
    log = ChangeLog(f"{out_dir}/changes")
    run_to_end(latest.writeStream.outputMode("update").foreachBatch(foreach_changelog(log)),
               f"{out_dir}/checkpoint")
    return log


def current_places(spark: SparkSession, log: ChangeLog, schema: T.StructType) -> DataFrame:
    return log.merged(spark, schema, ["place_id"], ["observed_at", "ingested_at"])


def _on_time(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("ingested_at") <= F.col("observed_at") + F.expr(f"INTERVAL {LATE_AFTER}"))


def hourly_counts(stream: DataFrame, out_dir: str) -> ChangeLog:
    """Counts per (UTC hour of observed_at, normalised category), late rows dropped, repeats once."""
    category = F.coalesce(F.lower(F.trim("category")), F.lit("unknown"))
    rows = (_on_time(stream)
            .withWatermark("observed_at", LATE_AFTER)
            .dropDuplicates(["place_id", "observed_at"])
            .select(F.window("observed_at", "1 hour")["start"].alias("window_start"), category.alias("category")))
    counts = rows.groupBy("window_start", "category").agg(F.count("*").alias("n"))
    log = ChangeLog(f"{out_dir}/changes")
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(foreach_changelog(log)),
               f"{out_dir}/checkpoint")
    return log


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("category", T.StringType()), T.StructField("n", T.LongType())])


def read_hourly(spark: SparkSession, log: ChangeLog) -> DataFrame:
    return log.merged(spark, HOURLY_SCHEMA, ["window_start", "category"], ["n"])


def _shape_hits(shapes: list[Shape]):
    """Column: ids of the shapes whose area holds some point of the row (boundary included)."""
    entries = F.array(*[F.struct(F.lit(s.shape_id).alias("id"), s.edges_literal().alias("edges"),
                                 F.lit(s.bbox[0]).alias("x0"), F.lit(s.bbox[1]).alias("y0"),
                                 F.lit(s.bbox[2]).alias("x1"), F.lit(s.bbox[3]).alias("y1")) for s in shapes])

    def hit(s):
        return F.exists(F.col("points"), lambda p: (p["x"] >= s["x0"]) & (p["x"] <= s["x1"]) &
                        (p["y"] >= s["y0"]) & (p["y"] <= s["y1"]) &
                        (pip.location(s["edges"], p["x"], p["y"]) != "exterior"))

    return F.transform(F.filter(entries, hit), lambda s: s["id"])


def geofence_counts(stream: DataFrame, shapes: list[Shape], out_dir: str) -> ChangeLog:
    """Distinct places per (shape, UTC day) among on-time rows whose points meet the shape.

    The query shapes are a small, fixed list, so each row is tested against
    all of them with built-in expressions instead of a join.  The watermark
    is on the day itself, delayed by one day plus the lateness allowance:
    a day's state is dropped only after no on-time row of that day can come.
    """
    rows = layers.with_geometry(_on_time(stream), "geom_json", fmt="geojson")
    rows = rows.withColumn("points", layers.point_set())
    # UTC day by epoch arithmetic, whatever the session time zone.
    day_start = F.timestamp_seconds(F.floor(F.unix_seconds("observed_at") / 86400) * 86400)
    hits = (rows.select("place_id", day_start.alias("day_start"),
                        F.explode(_shape_hits(shapes)).alias("shape_id"))
                .withWatermark("day_start", "26 hours")
                .dropDuplicates(["shape_id", "day_start", "place_id"]))
    counts = hits.groupBy("shape_id", "day_start").agg(F.count("*").alias("n_places"))
    log = ChangeLog(f"{out_dir}/changes")
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(foreach_changelog(log)),
               f"{out_dir}/checkpoint")
    return log


GEOFENCE_SCHEMA = T.StructType([T.StructField("shape_id", T.LongType()),
                                T.StructField("day_start", T.TimestampType()),
                                T.StructField("n_places", T.LongType())])


def read_geofence(spark: SparkSession, log: ChangeLog) -> DataFrame:
    merged = log.merged(spark, GEOFENCE_SCHEMA, ["shape_id", "day_start"], ["n_places"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("day_start") / 86400).cast("int"))
    return merged.select("shape_id", day.alias("day"), "n_places")
