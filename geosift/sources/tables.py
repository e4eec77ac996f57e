"""Loading the feature tables.

Tables are Parquet files named ``<name>.parquet`` under one folder.  Reading
through ``spark.read.parquet`` keeps column pruning and filter pushdown: later
``select`` and ``where`` steps reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def admin_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "admin_areas")


def places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "places")


def routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "routes")


def query_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "query_shapes")


def feature_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_pages")


def dataset_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dataset_docs")


def search_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_tasks")


def search_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_replies")
