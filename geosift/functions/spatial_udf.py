"""Arrow-batched UDFs for exact spatial predicates and buffer areas.

Only the exact test runs in Python; callers put a bounding-box filter in
front of it as a top-level conjunct (or a grid join), so most rows never
reach the Python stage.  Batches move as Arrow; the geometry struct is read
from Arrow offsets without per-value conversion.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from geosift import session as S
from geosift.functions import topology as T
from geosift.functions.geometry import GEOMETRY

PREDICATES = ["intersects", "contains", "within", "overlaps", "touches", "crosses"]
RELATION_FIELDS = [*PREDICATES, "covers", "covered_by", "interiors_meet"]
RELATION_TYPE = ("struct<" + ",".join(f"{n}:boolean" for n in RELATION_FIELDS) + ",boundary_dim:int>")


def _to_arrow(results: list) -> pa.Array:
    cols = [pa.array([None if r is None else r[n] for r in results], pa.bool_()) for n in RELATION_FIELDS]
    cols.append(pa.array([None if r is None else r["boundary_dim"] for r in results], pa.int32()))
    return pa.StructArray.from_arrays(cols, names=RELATION_FIELDS + ["boundary_dim"])


def relate_to(geom: Column, shape_parts: list) -> Column:
    """Predicates of each row's geometry against one constant shape: struct of booleans.

    ``relation.contains`` means the row's geometry contains the shape, and so on.
    """
    S.ship_package()
    shape = T.Prepared(shape_parts)

    @F.arrow_udf(RELATION_TYPE)
    def relate_constant(g: pa.Array) -> pa.Array:
        out = []
        for parts in T.parts_from_arrow(g):
            if parts is None:
                out.append(None)
                continue
            a = T.Prepared(parts)
            out.append(T.predicates(T.relate_prepared(a, shape), a.dim, shape.dim))
        return _to_arrow(out)

    return relate_constant(geom)


def _relations(ga: pa.Array, gb: pa.Array, rows: int = 256) -> list[dict | None]:
    """The named predicates of each pair of geometries; None where one is null.

    Geometries are unpacked ``rows`` pairs at a time, so memory does not grow with the size of a batch.
    """
    parts = (pa.array(range(at, min(at + rows, len(ga)))) for at in range(0, len(ga), rows))
    return [r for part in parts for r in _related(ga.take(part), gb.take(part))]


def _related(ga: pa.Array, gb: pa.Array) -> list[dict | None]:
    prepared = {}

    def prepare(parts):
        # Rows often share one side (a parent, a shape): prepare each distinct geometry once.
        key = tuple((d, tuple(r.tobytes() for r in rings)) for d, rings in parts)
        if key not in prepared:
            prepared[key] = T.Prepared(parts)
        return prepared[key]

    out = []
    for parts_a, parts_b in zip(T.parts_from_arrow(ga), T.parts_from_arrow(gb)):
        if parts_a is None or parts_b is None:
            out.append(None)
            continue
        a, b = prepare(parts_a), prepare(parts_b)
        out.append(T.predicates(T.relate_prepared(a, b), a.dim, b.dim))
    return out


def relate_pair(a: Column, b: Column) -> Column:
    """Predicates between two geometry columns, row by row (a relative to b)."""
    S.ship_package()

    @F.arrow_udf(RELATION_TYPE)
    def relate_rows(ga: pa.Array, gb: pa.Array) -> pa.Array:
        return _to_arrow(_relations(ga, gb))

    return relate_rows(a, b)


def predicate(name: str):
    """A function of two geometry columns that gives one of PREDICATES, as a UDF to register for SQL."""
    S.ship_package()

    @F.arrow_udf("boolean")
    def holds(ga: pa.Array, gb: pa.Array) -> pa.Array:
        return pa.array([None if r is None else bool(r[name]) for r in _relations(ga, gb)], pa.bool_())

    return holds


def geometry_from_wkt():
    """A function from WKT text to a geometry, as a UDF to register for SQL."""
    S.ship_package()
    returned = to_arrow_type(GEOMETRY)

    @F.arrow_udf(GEOMETRY)
    def read(texts: pa.Array) -> pa.Array:
        from geosift.functions.wkt import read_wkt

        known = {text: read_wkt(text) for text in set(texts.to_pylist())}
        return pa.array([known[text] for text in texts.to_pylist()], returned)

    return read


def buffer_area(geom: Column, distance: float) -> Column:
    """Planar area of the region within ``distance`` of each geometry."""
    S.ship_package()
    from geosift.functions import buffer as BUF

    @F.arrow_udf("double")
    def buffered(g: pa.Array) -> pa.Array:
        return pa.array([None if p is None else BUF.buffer_area(p, distance) for p in T.parts_from_arrow(g)],
                        pa.float64())

    return buffered(geom)
