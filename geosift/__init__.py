"""geosift: geospatial feature tables on Spark.

The package loads paged GeoJSON feature collections into typed DataFrames,
filters them by attributes and by spatial relationship, converts and measures
geometry columns and runs distributed spatial joins.  Every job is a plain
DataFrame plan: built-in expressions where they can say what is needed, and
Arrow-batched UDFs only for exact planar topology.
"""

__all__ = ["session"]
