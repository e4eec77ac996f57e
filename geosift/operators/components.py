"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosift.session import checkpoint


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of a graph given by its links: (node, component), the smallest node naming each.

    Alternates two steps until the links no longer change: every node hands its larger neighbours
    (large star), then its smaller ones (small star), to the smallest node it knows.  Each step is one
    partial minimum per node and one join, so a node with any number of links stays spread over tasks.
    The links of every step are a table in the shared checkpoint folder.  Links with a null end are ignored.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
    links, before = checkpoint(links.distinct()), None
    while True:
        links = checkpoint(_star(links, both_ways=True))
        links = checkpoint(_star(links, both_ways=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links (u > v) after one step; the large star looks at a node's links from both ends."""
    near = links.select(F.col("u").alias("node"), F.col("v").alias("other"))
    if both_ways:
        near = near.unionByName(links.select(F.col("v").alias("node"), F.col("u").alias("other")))
    # A table of its own, so that the join below shuffles both sides and Spark can split a hot node.
    least = checkpoint(near.groupBy("node").agg(F.min("other").alias("root")).select(
        "node", F.least("node", "root").alias("root")))
    moved = near.join(least, "node").where((F.col("other") > F.col("node")) if both_ways else F.lit(True)).select(
        F.col("other").alias("u"), F.col("root").alias("v"))
    if not both_ways:
        moved = moved.unionByName(least.select(F.col("node").alias("u"), F.col("root").alias("v")))
    return moved.where("u != v").distinct()
