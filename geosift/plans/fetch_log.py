"""Jobs over the saved search fetch log and the dataset metadata.

They cover the reading path of a paged feature search: the schema a
collection's metadata declares, page-size caps, following page cursors,
auditing scans, exploding pages into features, typing raw property values
and loading typed collection tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift import session as S
from geosift.functions import geometry as G
from geosift.functions import pip
from geosift.functions import typing as TY
from geosift.operators import filters as P
from geosift.sources import collections, metadata, pages, recorded, remote, tables

REQUESTED_PAGE_SIZES = [100, 3000, None]


def _log(spark, tables_dir):
    return tables.feature_pages(spark, tables_dir)


def _docs(spark, tables_dir):
    return tables.dataset_docs(spark, tables_dir)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column order and table types each collection's metadata declares."""
    return metadata.dataset_schema(_docs(spark, tables_dir))


PAGE_SIZE_CAPS_SQL = """
WITH caps AS (
  SELECT dataset_id,
         CASE WHEN json_type(doc, '$.config') IS NULL OR json_type(doc, '$.config') = 'NULL' THEN 2000
              ELSE CAST(json_extract(doc, '$.config.max_page_size') AS INTEGER) END AS cap
  FROM dataset_docs),
req AS (SELECT * FROM (VALUES (100), (3000), (NULL)) v(requested))
SELECT dataset_id, CAST(requested AS INTEGER) AS requested, cap,
       CASE WHEN requested IS NULL THEN cap ELSE least(requested, cap) END AS effective
FROM caps, req
"""


def page_size_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest page size per dataset and the effective size for 100, 3000 and no request."""
    return metadata.page_size_caps(_docs(spark, tables_dir), REQUESTED_PAGE_SIZES)


def explode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feature of every readable status-200 page, raw geometry and properties as JSON."""
    return pages.explode_features(_log(spark, tables_dir)).select(
        "fetch_id", "feature_seq", "collection_id", "feature_id", "geometry_json", "properties_json")


def follow_page_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scan's pages in cursor order, with the reason the walk stopped on the last one."""
    log = _log(spark, tables_dir)
    info = pages.distinct_fetches(pages.page_info(log))
    walk = pages.follow_cursors(S.checkpoint(info))
    return walk.select("scan_id", "page_seq", "fetch_id", "request_href", "n_features", "stop")


def scan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every scan; the audit table and the rejected scans are written as tables."""
    audit = pages.scan_audit(_log(spark, tables_dir))
    out = S.job_dir(spark, "scan_audit")
    table = write_table(audit, f"{out}/audit")
    table.where(F.col("outcome") != "complete").write.mode("overwrite").parquet(f"{out}/rejected")
    return table


LOAD_COLUMNS_EXTRA = ["scan_id", "page_seq", "feature_seq"]


def _load_and_write(spark, tables_dir, dataset_id, collection_id, job, **kw) -> DataFrame:
    log, docs = _log(spark, tables_dir), _docs(spark, tables_dir)
    typed = collections.load_collection(log, docs, dataset_id, collection_id, **kw)
    typed = typed.withColumn("collection_id", F.lit(collection_id))
    path = f"{S.job_dir(spark, job)}/features"
    written = write_table(typed, path, partition_by=["collection_id"])
    return written.where(F.col("collection_id") == collection_id)


def load_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the admin-units collection from every accepted scan, written partitioned by collection."""
    t = _load_and_write(spark, tables_dir, "admin-units", "admin-units", "load_collection")
    return t.select("scan_id", "page_seq", "feature_seq", "active", "area_km2", "code", "level", "name",
                    "population", "updated", "valid_from", F.col("geometry.type").alias("geometry_type"))


def load_codes_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the poi-kinds collection, which has no geometry column."""
    t = _load_and_write(spark, tables_dir, "poi-registry", "poi-kinds", "load_codes_collection")
    return t.select("scan_id", "page_seq", "feature_seq", "kind", "label")


def attribute_filtered_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """poi features with typed visits >= 100 and verified = true; the filter is sent to the source first."""
    pred = P.Ge("visits", 100) & P.Eq("verified", True)
    log, docs = _log(spark, tables_dir), _docs(spark, tables_dir)
    typed = collections.load_collection(log, docs, "poi-registry", "poi", where=pred)
    return typed.select("scan_id", "page_seq", "feature_seq", "feature_id", "visits", "verified")


def remote_paged_search_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed features of the listed searches, read through the remote source with recorded replies as the service.

    Searches that were rejected are written beside the features, with the reason.
    """
    docs = _docs(spark, tables_dir)
    dataset, collections_read = "poi-registry", ["poi", "poi-kinds"]
    services = metadata.parse_docs(docs).select("dataset_id", F.col("meta.config.url").alias("endpoint")).join(
        metadata.page_size_caps(docs, [None]).select("dataset_id", "cap"), "dataset_id")
    tasks = tables.search_tasks(spark, tables_dir).where((F.col("dataset_id") == dataset) & F.col("collection_id").isin(
        collections_read)).join(F.broadcast(services), "dataset_id")
    tasks = S.checkpoint(tasks.select(
        "scan_id", "collection_id", F.concat("endpoint", F.lit("/projects/"), "project_id", F.lit("/search")).alias("url"),
        F.least("page_size", "cap").alias("limit"), F.col("window_wkt").isNotNull().alias("windowed"),
        G.parse_wkt("window_wkt").alias("window")))
    window = F.when(F.col("windowed"), F.concat(F.lit(', "intersects": '), F.coalesce(
        G.to_geojson("window"), F.lit("null")))).otherwise("")
    body = F.concat(F.lit('{"limit": '), F.col("limit").cast("string"), F.lit(', "collections": ["'), "collection_id", F.lit('"]'),
                    window, F.lit("}"))
    raw, rejected = recorded.replay(tasks.withColumn("body", body), tables.search_replies(spark, tables_dir))
    found = raw.join(tasks.select(F.col("scan_id").alias("request"), "collection_id", "windowed", "window"), "request")

    context = ["request", "page_seq", "feature_seq", "feature_id", "windowed", "window"]
    typed = None
    for collection in collections_read:
        schema = metadata.resolve_collection(docs, dataset, collection)
        part = remote.typed_features(found.where(F.col("collection_id") == collection), schema, context, integer="long")
        typed = part if typed is None else typed.unionByName(part, allowMissingColumns=True)
    stored = S.checkpoint(typed)
    kept = stored.where(~F.col("windowed") | pip.intersects(F.col("geometry"), F.col("window"))).withColumnRenamed("request", "scan_id")
    out = S.job_dir(spark, "remote_paged_search_replay")
    write_table(rejected.withColumnRenamed("request", "scan_id"), f"{out}/rejected")
    return write_table(kept.select("scan_id", "page_seq", "feature_seq", "feature_id", "title", "kind", "label", "rating",
                                   "verified", "seen", "visits"), f"{out}/features")


# --- typing jobs --------------------------------------------------------------


def _declared(docs: DataFrame) -> DataFrame:
    """(dataset_id, collection_id, property, table_type) of every kept declared property."""
    cols = metadata.collection_columns(docs)
    return cols.select("dataset_id", "collection_id", F.explode("columns").alias("c")).select(
        "dataset_id", "collection_id", F.col("c.name").alias("property"), F.col("c.type").alias("table_type"))


def _declared_any(docs: DataFrame) -> DataFrame:
    """(dataset_id, collection_id, property) of every declared property, kept type or not."""
    meta = metadata.parse_docs(docs)
    per = meta.select("dataset_id", F.explode("meta.fields").alias("collection_id", "props"))
    return per.select("dataset_id", "collection_id", F.explode(F.map_keys("props")).alias("property"))


def property_values(spark: SparkSession, tables_dir: str, as_written: bool = False) -> DataFrame:
    """One row per (feature, property key present): raw variant value and the declared table type.

    With ``as_written`` a number is a string that ``typing.as_string`` reads as the text in the source.

    The declared list is metadata (one row per declared property), so its size
    is bounded by the documents, not by the log; it is joined on the key.
    """
    log, docs = _log(spark, tables_dir), _docs(spark, tables_dir)
    feats = pages.explode_features(log.where(F.col("status") == 200))
    text = TY.mark_numbers(F.col("properties_json")) if as_written else F.col("properties_json")
    props = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    kv = feats.select("fetch_id", "feature_seq", "dataset_id", "collection_id",
                      F.explode(props).alias("property", "value"))
    return kv.join(F.broadcast(_declared(docs)), ["dataset_id", "collection_id", "property"], "left")


def _typed_values(spark, tables_dir, table_type: str) -> DataFrame:
    return property_values(spark, tables_dir, table_type == "string").where(F.col("table_type") == table_type)


def type_integer_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value of properties declared integer, typed by round-half-up into a 32-bit int."""
    v = _typed_values(spark, tables_dir, "int")
    return v.select("fetch_id", "feature_seq", "property", F.to_json("value").alias("raw_json"),
                    TY.as_integer(F.col("value")).alias("value"))


def type_double_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value of properties declared number, typed as a double."""
    v = _typed_values(spark, tables_dir, "double")
    return v.select("fetch_id", "feature_seq", "property", F.to_json("value").alias("raw_json"),
                    TY.as_double(F.col("value")).alias("value"))


def type_string_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value of properties declared string (not date-time), typed as text."""
    v = _typed_values(spark, tables_dir, "string")
    return v.select("fetch_id", "feature_seq", "property", TY.as_string(F.col("value")).alias("value"))


def type_boolean_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value of properties declared boolean; only JSON true and false are kept."""
    v = _typed_values(spark, tables_dir, "boolean")
    return v.select("fetch_id", "feature_seq", "property", TY.as_boolean(F.col("value")).alias("value"))


def parse_datetime_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value of properties declared date-time, parsed into a UTC timestamp."""
    v = _typed_values(spark, tables_dir, "timestamp")
    raw = F.when(TY.kind(F.col("value")) == "string", F.try_variant_get("value", "$", "string"))
    return v.select("fetch_id", "feature_seq", "property", raw.alias("raw"),
                    TY.as_timestamp(F.col("value")).alias("value"))


def align_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """poi feature properties laid out in declared column order, typed, undeclared keys dropped."""
    log, docs = _log(spark, tables_dir), _docs(spark, tables_dir)
    schema = metadata.resolve_collection(docs, "poi-registry", "poi")
    scoped = log.where((F.col("dataset_id") == "poi-registry") & (F.col("collection_id") == "poi"))
    feats = pages.explode_features(scoped)
    cols = [TY.typed_property(name, t).alias(name) for name, t in schema.columns]
    return TY.parsed_properties(feats).select("fetch_id", "feature_seq", *cols)


def property_kind_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection and key: values present, JSON null, absent, and lost by typing."""
    log, docs = _log(spark, tables_dir), _docs(spark, tables_dir)
    values = property_values(spark, tables_dir)
    typed_null = F.lit(None).cast("boolean")
    for t in ("int", "double", "string", "boolean", "timestamp"):
        typed_null = F.when(F.col("table_type") == t, TY.typed(F.col("value"), t).isNull()).otherwise(typed_null)
    k = TY.kind(F.col("value"))
    seen = (values.groupBy("dataset_id", "collection_id", "property")
                  .agg(F.first("table_type", ignorenulls=True).alias("table_type"),
                       F.sum(F.when(k != "null", 1).otherwise(0)).cast("long").alias("present"),
                       F.sum(F.when(k == "null", 1).otherwise(0)).cast("long").alias("json_null"),
                       F.sum(F.when((k != "null") & typed_null, 1).otherwise(0)).cast("long").alias("typed_null")))
    feats = pages.explode_features(log.where(F.col("status") == 200))
    totals = feats.groupBy("dataset_id", "collection_id").agg(F.count("*").alias("n"))
    declared = _declared(docs)
    undeclared_seen = seen.join(F.broadcast(_declared_any(docs)), ["dataset_id", "collection_id", "property"],
                                "left_anti")
    keys = (undeclared_seen.select("dataset_id", "collection_id", "property")
                .unionByName(declared.select("dataset_id", "collection_id", "property")).distinct())
    out = (keys.join(totals, ["dataset_id", "collection_id"], "left")
               .join(seen.drop("table_type"), ["dataset_id", "collection_id", "property"], "left")
               .join(F.broadcast(_declared(docs)), ["dataset_id", "collection_id", "property"], "left"))
    present = F.coalesce("present", F.lit(0).cast("long"))
    json_null = F.coalesce("json_null", F.lit(0).cast("long"))
    return out.select("collection_id", "property", F.col("table_type").alias("declared_type"),
                      present.alias("present"), json_null.alias("json_null"),
                      (F.coalesce("n", F.lit(0).cast("long")) - present - json_null).alias("absent"),
                      F.when(F.col("table_type").isNotNull(), F.coalesce("typed_null", F.lit(0).cast("long")))
                       .alias("typed_null"))


def collection_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature occurrences and distinct feature ids per collection and geometry kind."""
    feats = pages.explode_features(_log(spark, tables_dir))
    geom = G.parse_geojson("geometry_json")
    kind = (F.when(F.col("geometry_json").isNull(), F.lit("missing"))
             .otherwise(F.coalesce(geom["type"], F.lit("unreadable"))))
    return (feats.select("collection_id", "feature_id", kind.alias("geometry_kind"))
                 .groupBy("collection_id", "geometry_kind")
                 .agg(F.count("*").alias("features"), F.count_distinct("feature_id").alias("distinct_ids")))
