"""Where the boundaries of features meet, found edge by edge.

To relate two shapes their boundaries are cut into edges.  Edges are matched like any
boxes, so the edges of one very detailed pair of shapes are spread over the cluster, and what
each match says about its pair of features is aggregated.  Everything is decided by built-in
expressions on the stored coordinates, exactly for binary fractions of moderate size.

The edges of areas run with the inside on their left.  Where two areas touch at a point, each fills
the sector between its two edges there; their interiors meet if the sectors do.  If no boundaries
cross, only one area lying in the other remains, which one vertex of each ring decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosift import session as S
from geosift.functions import pip
from geosift.operators import spatial_join as SJ

Direction = tuple[Column, Column]


def _cross(a: Direction, b: Direction) -> Column:
    return a[0] * b[1] - a[1] * b[0]


def _direction(e: Column, start: str, end: str) -> Direction:
    return e[f"x{end}"] - e[f"x{start}"], e[f"y{end}"] - e[f"y{start}"]


def _within(d: Direction, sector: tuple[Direction, Direction]) -> Column:
    """A direction lies strictly inside a sector, which runs counterclockwise from its first direction to its second."""
    first, second = sector
    turn = _cross(first, second)
    return (F.when(turn > 0, (_cross(first, d) > 0) & (_cross(d, second) > 0))
             .when(turn < 0, (_cross(second, d) < 0) | (_cross(d, first) < 0))
             .otherwise(_cross(first, d) > 0))


def _sectors_meet(a: tuple[Direction, Direction], b: tuple[Direction, Direction]) -> Column:
    same_start = (_cross(a[0], b[0]) == 0) & (a[0][0] * b[0][0] + a[0][1] * b[0][1] > 0)
    return same_start | _within(a[0], b) | _within(b[0], a)


def _at_start(e: Column) -> tuple[Direction, Direction]:
    """The sector that an area fills at the first end of an edge; (x0, y0) is the vertex before."""
    return _direction(e, "1", "2"), _direction(e, "1", "0")


def _along(e: Column) -> tuple[Direction, Direction]:
    """The sector that an area fills at any other point of an edge: all that is left of it."""
    return _direction(e, "1", "2"), _direction(e, "2", "1")


def _same(a: Column, i: int, b: Column, j: int) -> Column:
    return (a[f"x{i}"] == b[f"x{j}"]) & (a[f"y{i}"] == b[f"y{j}"])


def area_edges(areas: DataFrame, id_col: str, geom: str = "geometry") -> DataFrame:
    """(id, edge) for all edges of the polygons of each area, with the inside on the left."""
    rings = areas.select(id_col, F.explode(F.filter(F.col(f"{geom}.parts"), lambda p: p["dim"] == 2)).alias("part")).select(
        id_col, F.posexplode("part.rings").alias("nth", "ring")).select(
        id_col, "nth", pip.ring_edges(pip.merge_collinear(F.col("ring"))).alias("edges"))
    doubled_area = F.aggregate("edges", F.lit(0.0), lambda total, e: total + (
        (e["x1"] - F.col("edges")[0]["x1"]) * (e["y2"] - e["y1"]) - (e["y1"] - F.col("edges")[0]["y1"]) * (e["x2"] - e["x1"])))
    turned = rings.withColumn("forward", (doubled_area > 0) == (F.col("nth") == 0)).where(F.size("edges") > 2)

    def directed(e: Column, i: Column) -> Column:
        n, edges = F.size("edges"), F.col("edges")
        before, after = edges[(i + n - 1) % n], edges[(i + 1) % n]
        pick = lambda forward, backward, name: F.when(F.col("forward"), forward).otherwise(backward).alias(name)
        return F.struct(pick(before["x1"], after["x2"], "x0"), pick(before["y1"], after["y2"], "y0"),
                        pick(e["x1"], e["x2"], "x1"), pick(e["y1"], e["y2"], "y1"),
                        pick(e["x2"], e["x1"], "x2"), pick(e["y2"], e["y1"], "y2"))

    return turned.select(id_col, F.explode(F.transform("edges", directed)).alias("edge"))


def _edge_matches(edges: DataFrame, id_col: str) -> DataFrame:
    """(a, b) for every two edges of different features whose boxes meet, a having the smaller id."""
    box = F.struct(F.least("edge.x1", "edge.x2").alias("xmin"), F.least("edge.y1", "edge.y2").alias("ymin"),
                   F.greatest("edge.x1", "edge.x2").alias("xmax"), F.greatest("edge.y1", "edge.y2").alias("ymax"))
    boxes = edges.select(F.struct(F.col(id_col).alias("id"), "edge").alias("row"), box.alias("box"))
    return SJ.matching_boxes(boxes, boxes, lambda a, b: a["id"] < b["id"]).withColumnsRenamed({"_a": "a", "_b": "b"})


def area_contacts(areas: DataFrame, id_col: str = "area_id", geom: str = "geometry") -> DataFrame:
    """(left_id, right_id, overlap, shares_edge) of every two areas that share a point, left_id being the smaller.

    ``overlap`` tells that their interiors meet, ``shares_edge`` that their boundaries share a piece of positive length.
    Ids are unique; areas without polygons match nothing.
    """
    edges = S.checkpoint(area_edges(areas, id_col, geom))
    a, b = F.col("a.edge"), F.col("b.edge")
    turns = [F.signum(pip.orient(e, w[f"x{i}"], w[f"y{i}"])) for e, w in ((a, b), (b, a)) for i in (1, 2)]
    crossing = (turns[0] * turns[1] < 0) & (turns[2] * turns[3] < 0)
    a_on_b = pip.on_edge(b, a["x1"], a["y1"]) & ~_same(a, 1, b, 2)
    b_on_a = pip.on_edge(a, b["x1"], b["y1"]) & ~_same(b, 1, a, 1) & ~_same(b, 1, a, 2)
    overlap = (crossing | (a_on_b & F.when(_same(a, 1, b, 1), _sectors_meet(_at_start(a), _at_start(b))).otherwise(
        _sectors_meet(_at_start(a), _along(b)))) | (b_on_a & _sectors_meet(_along(a), _at_start(b))))
    touching = _edge_matches(edges, id_col).where(crossing | a_on_b | b_on_a | pip.segments_overlap(a, b)).select(
        F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id"), overlap.alias("overlap"),
        pip.segments_overlap(a, b).alias("shares_edge"))

    # One vertex of each ring: if it lies strictly inside another area, so does some of the ring's own area.
    rings = areas.select(F.col(id_col).alias("of"), F.explode(F.filter(F.col(f"{geom}.parts"), lambda p: p["dim"] == 2)).alias(
        "part")).select("of", F.explode("part.rings").alias("ring")).select("of", F.col("ring")[0]["x"].alias("x"), F.col("ring")[0]["y"].alias("y"))
    inside = SJ.points_in_polygons(rings, "of", areas.select(F.col(id_col).alias("id"), F.col(geom).alias("geometry")), ["id"],
                                   SJ.choose_cell_size(areas, geom), boundary=False).where("of != id").select(
        F.least("of", "id").alias("left_id"), F.greatest("of", "id").alias("right_id"), F.lit(True).alias("overlap"),
        F.lit(False).alias("shares_edge"))
    return touching.unionByName(inside).groupBy("left_id", "right_id").agg(
        F.bool_or("overlap").alias("overlap"), F.bool_or("shares_edge").alias("shares_edge"))


def line_edges(lines: DataFrame, id_col: str, geom: str = "geometry") -> DataFrame:
    """(id, edge) for the segments of each feature's lines, with number ``n`` of ``total`` and the ``ends`` that lie on them.

    The ends of a feature are the points where an odd number of its lines' first and last vertices lie.  A line
    without length is one segment.
    """
    paths = F.transform(F.filter(F.col(f"{geom}.parts"), lambda p: p["dim"] == 1), lambda p: pip.merge_collinear(p["rings"][0]))
    tips = F.flatten(F.transform("paths", lambda p: F.array(p[0], p[F.size(p) - 1])))
    split = F.flatten(F.transform("paths", lambda p: F.when(F.size(pip.ring_edges(p)) > 0, pip.ring_edges(p)).otherwise(F.array(
        F.struct(p[0]["x"].alias("x1"), p[0]["y"].alias("y1"), p[0]["x"].alias("x2"), p[0]["y"].alias("y2"))))))
    rows = lines.select(F.col(id_col), paths.alias("paths")).select(id_col, tips.alias("tips"), split.alias("split"))
    ends = F.filter(F.array_distinct("tips"), lambda q: F.size(F.filter("tips", lambda t: t == q)) % 2 == 1)
    return rows.select(id_col, ends.alias("ends"), F.size("split").alias("total"), F.posexplode("split").alias("n", "e")).select(
        id_col, F.struct("e.*", "n", "total", F.filter("ends", lambda q: pip.on_edge(F.col("e"), q["x"], q["y"])).alias("ends")).alias("edge"))


def _all_on(spans: DataFrame, side: str) -> DataFrame:
    """Pairs in which every segment of one side is covered by what the other shares with it."""
    edge = F.col(f"{side}.edge")
    first, last = (F.struct(F.col(f"{side}.edge.x{i}").alias("x"), F.col(f"{side}.edge.y{i}").alias("y")) for i in (1, 2))
    reached = F.aggregate(F.array_sort("shared"), F.col("start"), lambda at, s: F.when(
        s["low"] <= at, F.greatest(at, s["high"])).otherwise(at))
    return (spans.where("shared is not null").groupBy("left_id", "right_id", edge["n"].alias("n"), edge["total"].alias("total"),
                                                      F.least(first, last).alias("start"), F.greatest(first, last).alias("stop"))
            .agg(F.collect_list("shared").alias("shared")).where((F.array_min("shared")["low"] == F.col("start")) & (reached == F.col("stop")))
            .groupBy("left_id", "right_id", "total").count().where("count = total").select("left_id", "right_id", F.lit(True).alias(f"{side}_covered")))


def line_contacts(lines: DataFrame, id_col: str, geom: str = "geometry") -> DataFrame:
    """(left_id, right_id, relation) of every two features whose lines share a point, left_id being the smaller.

    ``relation`` is the first that holds: equals, contains (the right one lies on the left one), within, overlaps (they
    share a stretch), crosses (they share a point that is an end of neither), touches.  Ids are unique.
    """
    edges = S.checkpoint(line_edges(lines, id_col, geom))
    a, b = F.col("a.edge"), F.col("b.edge")
    point = lambda e, i: F.struct(e[f"x{i}"].alias("x"), e[f"y{i}"].alias("y"))
    is_end = lambda p: F.array_contains(a["ends"], p) | F.array_contains(b["ends"], p)
    turns = [F.signum(pip.orient(e, w[f"x{i}"], w[f"y{i}"])) for e, w in ((a, b), (b, a)) for i in (1, 2)]
    crossing = (turns[0] * turns[1] < 0) & (turns[2] * turns[3] < 0)
    ended = F.exists(a["ends"], lambda q: pip.on_edge(b, q["x"], q["y"])) | F.exists(b["ends"], lambda q: pip.on_edge(a, q["x"], q["y"]))
    inner = crossing & ~ended
    for e, w in ((a, b), (b, a)):
        for i in (1, 2):
            inner = inner | (pip.on_edge(w, e[f"x{i}"], e[f"y{i}"]) & ~is_end(point(e, i)))
    # On one line, what two segments share runs between two of their vertices, so it is known exactly.
    low = F.greatest(F.least(point(a, 1), point(a, 2)), F.least(point(b, 1), point(b, 2)))
    high = F.least(F.greatest(point(a, 1), point(a, 2)), F.greatest(point(b, 1), point(b, 2)))
    in_line = (turns[0] == 0) & (turns[1] == 0) & (turns[2] == 0) & (turns[3] == 0) & (low <= high)
    spans = S.checkpoint(_edge_matches(edges, id_col).where(pip.segments_meet(a, b)).select(
        F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id"), "a", "b", inner.alias("inner"),
        F.when(in_line, F.struct(low.alias("low"), high.alias("high"))).alias("shared")))
    pairs = spans.groupBy("left_id", "right_id").agg(F.bool_or("inner").alias("inner"), F.coalesce(
        F.bool_or(F.col("shared.low") < F.col("shared.high")), F.lit(False)).alias("stretch"))
    relation = (F.when(F.col("a_covered") & F.col("b_covered"), "equals").when(F.col("b_covered"), "contains")
                .when(F.col("a_covered"), "within").when(F.col("stretch"), "overlaps").when(F.col("inner"), "crosses").otherwise("touches"))
    return pairs.join(_all_on(spans, "a"), ["left_id", "right_id"], "left").join(
        _all_on(spans, "b"), ["left_id", "right_id"], "left").select("left_id", "right_id", relation.alias("relation"))
