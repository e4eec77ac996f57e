"""Named jobs over the feature tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` and returns its result without running it,
so the caller decides whether to collect, count or write.
"""
