"""Independent geometry oracle: the JTS library that ships inside Spark's JVM.

Used only by tests.  Predicates are evaluated on WKT text collected from the
small test tables, one call per pair.
"""

from __future__ import annotations


class Jts:
    def __init__(self, spark):
        self._jts = spark._jvm.org.locationtech.jts
        self._reader = self._jts.io.WKTReader()

    def read(self, wkt: str):
        if wkt is None:
            return None
        try:
            g = self._reader.read(wkt)
        except Exception:
            return None
        return g

    def relate(self, a, b) -> str:
        return a.relate(b).toString()
