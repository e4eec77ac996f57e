"""Dataset metadata documents: table schemas and page-size caps.

A metadata document names a dataset's collections, the properties each one
declares (``title``, ``type``, optional ``format``) and each collection's
geometry type.  The table schema of a collection is its kept properties sorted
by name (byte order), then a ``geometry`` column when the collection has a
geometry type other than ``none``.  Arrays, objects and unknown types are not
columns.  A declared property called ``geometry`` would collide with the
geometry column, so such a collection is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_SCHEMA = (
    "struct<name:string,alias:string,"
    "config:struct<provider_name:string,url:string,max_page_size:bigint>,"
    "fields:map<string,map<string,struct<title:string,type:string,format:string>>>,"
    "geometry_types:map<string,string>>"
)
DEFAULT_PAGE_CAP = 2000


def parse_docs(docs: DataFrame) -> DataFrame:
    """dataset_id, project_id and the parsed document as ``meta``."""
    return docs.select("dataset_id", "project_id", F.from_json("doc", DOC_SCHEMA).alias("meta"))


def _table_type(prop: Column) -> Column:
    t = prop["type"]
    return (F.when((t == "string") & (prop["format"] == "date-time"), F.lit("timestamp"))
             .when(t == "string", F.lit("string"))
             .when(t == "integer", F.lit("int"))
             .when(t == "number", F.lit("double"))
             .when(t == "boolean", F.lit("boolean")))


def collection_columns(docs: DataFrame) -> DataFrame:
    """One row per (dataset, collection): ordered ``columns`` array<struct<name, type>>, or rejected.

    Columns: dataset_id, project_id, collection_id, columns, has_geometry, rejected.
    """
    meta = parse_docs(docs)
    fields = F.col("meta.fields")
    gtypes = F.col("meta.geometry_types")
    collections = F.array_union(F.coalesce(F.map_keys(fields), F.array().cast("array<string>")),
                                F.coalesce(F.map_keys(gtypes), F.array().cast("array<string>")))
    per = meta.select("dataset_id", "project_id", "meta", F.explode(collections).alias("collection_id"))
    props = F.map_entries(F.coalesce(fields[F.col("collection_id")],
                                     F.create_map().cast("map<string,struct<title:string,type:string,format:string>>")))
    typed = F.transform(props, lambda e: F.struct(e["key"].alias("name"), _table_type(e["value"]).alias("type")))
    kept = F.array_sort(F.filter(typed, lambda c: c["type"].isNotNull()),
                        lambda a, b: F.when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0))
    gtype = gtypes[F.col("collection_id")]
    has_geometry = gtype.isNotNull() & (F.lower(gtype) != "none")
    declares_geometry = F.exists(props, lambda e: e["key"] == "geometry")
    return per.select(
        "dataset_id", "project_id", "collection_id",
        kept.alias("columns"), has_geometry.alias("has_geometry"),
        (has_geometry & declares_geometry).alias("rejected"))


def dataset_schema(docs: DataFrame) -> DataFrame:
    """One row per (dataset_id, collection_id, position): column_name and data_type."""
    cols = collection_columns(docs)
    geometry = F.when(F.col("has_geometry"), F.array(F.struct(F.lit("geometry").alias("name"),
                                                              F.lit("geometry").alias("type"))))
    all_cols = F.when(F.col("rejected"), F.array(F.struct(F.lit(None).cast("string").alias("name"),
                                                          F.lit("rejected").alias("type")))) \
        .otherwise(F.concat(F.col("columns"), F.coalesce(geometry, F.array().cast(
            "array<struct<name:string,type:string>>"))))
    return (cols.select("dataset_id", "collection_id", F.posexplode(all_cols).alias("pos", "c"))
                .select("dataset_id", "collection_id", (F.col("pos") + 1).cast("int").alias("position"),
                        F.col("c.name").alias("column_name"), F.col("c.type").alias("data_type")))


def page_size_caps(docs: DataFrame, requested: list[int | None]) -> DataFrame:
    """Per dataset and requested size: the cap and the effective page size.

    The cap is the document's ``config.max_page_size``, or 2000 when the
    document has no config.  A request above the cap is clamped; no request
    means the cap.
    """
    meta = parse_docs(docs)
    cap = F.when(F.col("meta.config").isNull(), F.lit(DEFAULT_PAGE_CAP)) \
        .otherwise(F.col("meta.config.max_page_size")).cast("int")
    req = F.array(*[F.lit(r).cast("int") for r in requested])
    out = meta.select("dataset_id", cap.alias("cap"), F.explode(req).alias("requested"))
    return out.select("dataset_id", "requested", "cap",
                      F.when(F.col("requested").isNull(), F.col("cap"))
                       .otherwise(F.least("requested", "cap")).alias("effective"))


def effective_page_size(cap: int | None, requested: int | None) -> int:
    """Driver-side form of the page-size rule, for building search requests."""
    limit = DEFAULT_PAGE_CAP if cap is None else cap
    return limit if requested is None else min(requested, limit)


@dataclass(frozen=True)
class CollectionSchema:
    dataset_id: str
    project_id: str
    collection_id: str
    columns: tuple  # of (name, table type)
    has_geometry: bool
    cap: int


def resolve_collection(docs: DataFrame, dataset_id: str, collection_id: str | None = None) -> CollectionSchema:
    """Read one collection's schema from the metadata, once, on the driver.

    The collection defaults to the dataset name.  Raises for an unknown
    collection and for a rejected one.
    """
    collection_id = collection_id or dataset_id
    caps = page_size_caps(docs, [None]).where(F.col("dataset_id") == dataset_id)
    rows = (collection_columns(docs)
            .where((F.col("dataset_id") == dataset_id) & (F.col("collection_id") == collection_id))
            .join(caps.select("dataset_id", "cap"), "dataset_id", "left")
            .limit(2).collect())
    if not rows:
        raise ValueError(f"collection {collection_id!r} is not declared by dataset {dataset_id!r}")
    row = rows[0]
    if row["rejected"]:
        raise ValueError(f"collection {collection_id!r} declares a property named 'geometry'")
    return CollectionSchema(dataset_id, row["project_id"], collection_id,
                            tuple((c["name"], c["type"]) for c in row["columns"]),
                            bool(row["has_geometry"]), row["cap"])
