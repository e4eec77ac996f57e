"""Current feature layers with parsed geometry, shared by the spatial jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosift import session as S
from geosift.functions import geometry as G
from geosift.operators.history import latest_areas_of, latest_places_of


def with_geometry(df: DataFrame, text_col: str, fmt: str = "wkt", name: str = "geometry") -> DataFrame:
    """Add a parsed geometry column from WKT or GeoJSON text.

    The parsed struct gets its own projection, so later expressions refer to
    it instead of repeating the parser in the plan.
    """
    return G.with_parsed_geometry(df, text_col, fmt, name)


def current_areas(areas: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Latest version of every area with its parsed ``geometry``.

    ``cols`` limits the columns carried through the merge (the key, version
    time and WKT are always kept), so wide attributes are not shuffled.
    """
    if cols is not None:
        keep = list(dict.fromkeys(["area_id", "updated_at", "geom_wkt", *cols]))
        areas = areas.select(*keep)
    return with_geometry(latest_areas_of(areas), "geom_wkt")


def usable(df: DataFrame, name: str = "geometry") -> DataFrame:
    """Rows whose geometry is readable and not empty."""
    return df.where(F.col(name).isNotNull() & (F.size(F.col(f"{name}.parts")) > 0))


def point_set(geom_col: str = "geometry"):
    """Positions of a Point or MultiPoint geometry (null for other types)."""
    g = F.col(geom_col)
    return F.when(g["type"].isin("Point", "MultiPoint"), G.positions(g))


def current_points(places: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Current places with ``geometry`` and ``points`` (array<struct<x, y>>, null unless Point/MultiPoint).

    Rows whose point set is unreadable are kept with null ``points``; filter
    after materializing (a filter on ``points`` pushed below the parse would
    repeat the parser).  ``cols`` limits the columns carried through the merge.
    """
    if cols is not None:
        keep = list(dict.fromkeys(["place_id", "observed_at", "ingested_at", "geom_json", *cols]))
        places = places.select(*keep)
    cur = with_geometry(latest_places_of(places), "geom_json", fmt="geojson")
    return cur.withColumn("points", point_set())


def has_points(df: DataFrame) -> DataFrame:
    return df.where(F.col("points").isNotNull() & (F.size("points") > 0))


def exploded_points(points: DataFrame, id_col: str = "place_id", keep: list[str] | None = None) -> DataFrame:
    """One row per position: id, x, y, its index in the place (pos) and whether the place has one position.

    Places without a readable point set produce no rows (exploding a null or
    empty array yields nothing), so no filter on the parsed column is needed.
    """
    keep = keep or []
    return points.select(id_col, *keep, (F.size("points") == 1).alias("single"),
                         F.posexplode("points").alias("pos", "p")).select(
        id_col, *keep, "single", "pos", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for parsed layers that a job reads several times: parsing runs
    once, later plans stay small, and a lost executor recomputes nothing
    upstream of the checkpoint.
    """
    return S.checkpoint(df)
