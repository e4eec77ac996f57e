"""Query shapes: constant geometries picked by label, prepared once on the driver.

A query shape is one small row (the shape table has a fixed size), so it is
read to the driver once and turned into literals: its bounding box for the
prefilter, its edges for built-in point tests, and its parts for the exact
Python test.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosift.functions import geometry as G
from geosift.functions import topology as TOPO


@dataclass
class Shape:
    shape_id: int
    label: str
    kind: str
    wkt: str
    geometry: object  # Row of the parsed geometry struct
    parts: list

    @property
    def bbox(self):
        b = self.geometry["bbox"]
        return b["xmin"], b["ymin"], b["xmax"], b["ymax"]

    def bbox_filter(self, geom: Column) -> Column:
        """The row's box meets the shape's box: a top-level conjunct placed before any exact test."""
        return G.bbox_overlaps(geom["bbox"], *self.bbox)

    def edges_literal(self) -> Column:
        """The shape's polygon edges as a literal array<struct<x1, y1, x2, y2>>."""
        edges = []
        for dim, rings in self.parts:
            if dim != 2:
                continue
            for r in rings:
                for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
                    if x1 != x2 or y1 != y2:
                        edges.append(F.struct(F.lit(float(x1)).alias("x1"), F.lit(float(y1)).alias("y1"),
                                              F.lit(float(x2)).alias("x2"), F.lit(float(y2)).alias("y2")))
        return F.array(*edges)

    def edge_lists(self):
        """(all edges, polygon edges, one anchor per part, isolated points) as Python lists."""
        all_edges, poly_edges, anchors, points = [], [], [], []
        for dim, rings in self.parts:
            if dim == 0:
                points.append((float(rings[0][0][0]), float(rings[0][0][1])))
                continue
            anchors.append((float(rings[0][0][0]), float(rings[0][0][1])))
            for r in rings:
                for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
                    if x1 != x2 or y1 != y2:
                        all_edges.append((x1, y1, x2, y2))
                        if dim == 2:
                            poly_edges.append((x1, y1, x2, y2))
        return all_edges, poly_edges, anchors, points

    def intersects(self, geom: Column) -> Column:
        """Built-in exact test: the geometry column intersects this shape (boundary included)."""
        from geosift.functions import pip

        return pip.intersects_constant(geom, *self.edge_lists())

    def point(self) -> tuple[float, float]:
        (dim, rings), = self.parts
        return float(rings[0][0][0]), float(rings[0][0][1])


def load_shapes(shapes: DataFrame, labels: list[str] | None = None) -> list[Shape]:
    """Parse and collect query shapes (all, or those with the given labels)."""
    df = shapes if labels is None else shapes.where(F.col("label").isin(labels))
    rows = df.select("shape_id", "label", "kind", "geom_wkt", G.parse_wkt("geom_wkt").alias("g")).collect()
    return [Shape(r["shape_id"], r["label"], r["kind"], r["geom_wkt"], r["g"], TOPO.parts_from_row(r["g"]))
            for r in rows]


def shape_by_label(shapes: DataFrame, label: str) -> Shape:
    found = load_shapes(shapes, [label])
    if not found:
        raise ValueError(f"no query shape labelled {label!r}")
    return found[0]
