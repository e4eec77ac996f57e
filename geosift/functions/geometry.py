"""The geometry column and the built-in expressions that build, export and measure it.

A geometry is a struct::

    type:  string                 -- GeoJSON type name
    parts: array<struct<dim: int, rings: array<array<struct<x: double, y: double>>>>>
    bbox:  struct<xmin, ymin, xmax, ymax: double>

A point is one part of dim 0 holding one ring of one position; a line is one
part of dim 1 holding one path; a polygon is one part of dim 2 with the shell
first and its holes after.  Multi-geometries and collections have several
parts.  An empty geometry has no parts and a null bbox; a missing or
unreadable geometry is SQL NULL.  Coordinates are planar x and y.

Everything here is a Catalyst expression (``from_json``, ``regexp_replace``,
``transform``, ``aggregate``), so parsing and measuring stay inside the JVM and
Parquet can store the struct as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
PART = T.StructType([
    T.StructField("dim", T.IntegerType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(POSITION))),
])
BBOX = T.StructType([T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])
GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("parts", T.ArrayType(PART)),
    T.StructField("bbox", BBOX),
])

# GeoJSON type names keyed by the upper-case WKT keyword.
TYPE_NAMES = {
    "POINT": "Point",
    "LINESTRING": "LineString",
    "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint",
    "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
    "GEOMETRYCOLLECTION": "GeometryCollection",
}

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_DEPTH_SCHEMA = {
    1: "array<double>",
    2: "array<array<double>>",
    3: "array<array<array<double>>>",
    4: "array<array<array<array<double>>>>",
}


# ----------------------------------------------------------------------------
# positions, rings and parts from parsed coordinate arrays


def _pos_ok(v: Column) -> Column:
    """A position: at least two numbers, the first two finite (NaN compares above infinity)."""
    return (F.size(v) >= 2) & (F.abs(F.get(v, 0)) < float("inf")) & (F.abs(F.get(v, 1)) < float("inf"))


def _positions(path: Column) -> Column:
    return F.transform(path, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))


def _checked_positions(path: Column) -> Column:
    """array<struct<x, y>> of a path, or null when any position is malformed."""
    return F.when(F.forall(path, _pos_ok), _positions(path))


def _part(dim: int, rings: Column) -> Column:
    return F.struct(F.lit(dim).alias("dim"), rings.alias("rings"))


def _closed(ring: Column) -> Column:
    return (F.size(ring) >= 4) & (F.get(ring, 0) == F.get(ring, F.size(ring) - 1))


def _all(arr: Column, pred) -> Column:
    return arr.isNotNull() & F.coalesce(F.forall(arr, pred), F.lit(False))


def _parts_from_depths(kind: Column, d1: Column, d2: Column, d3: Column, d4: Column,
                       point_depth_one: bool) -> Column:
    """Parts from coordinate arrays parsed at each nesting depth; null when malformed.

    ``point_depth_one`` is true for GeoJSON, whose Point holds one position;
    WKT text converted to JSON wraps a point's position in one more array.
    Positions are checked once per depth, then each type picks its shape.
    """
    checked = F.struct(
        F.when(_pos_ok(d1), F.array(F.struct(F.get(d1, 0).alias("x"), F.get(d1, 1).alias("y")))).alias("p1"),
        _checked_positions(d2).alias("p2"),
        F.when(_all(d3, lambda r: r.isNotNull() & F.forall(r, _pos_ok)), F.transform(d3, _positions)).alias("p3"),
        F.when(_all(d4, lambda q: q.isNotNull() & F.forall(q, lambda r: r.isNotNull() & F.forall(r, _pos_ok))),
               F.transform(d4, lambda q: F.transform(q, _positions))).alias("p4"))

    def pick(c):
        p1, p2, p3, p4 = c["p1"], c["p2"], c["p3"], c["p4"]
        point = (F.when(p1.isNotNull(), F.array(_part(0, F.array(p1)))) if point_depth_one
                 else F.when(F.size(p2) == 1, F.array(_part(0, F.array(p2)))))
        polys_ok = _all(p4, lambda q: (F.size(q) >= 1) & F.forall(q, _closed))
        return (F.when(kind == "Point", point)
                 .when(kind == "LineString", F.when(F.size(p2) >= 2, F.array(_part(1, F.array(p2)))))
                 .when(kind == "Polygon", F.when(_all(p3, _closed) & (F.size(p3) >= 1), F.array(_part(2, p3))))
                 .when(kind == "MultiPoint", F.coalesce(*[
                     F.transform(p2, lambda v: _part(0, F.array(F.array(v)))),
                     F.when(_all(p3, lambda r: F.size(r) == 1), F.transform(p3, lambda r: _part(0, F.array(r))))
                 ][:1 if point_depth_one else 2]))
                 .when(kind == "MultiLineString", F.when(_all(p3, lambda r: F.size(r) >= 2),
                                                         F.transform(p3, lambda r: _part(1, F.array(r)))))
                 .when(kind == "MultiPolygon", F.when(polys_ok, F.transform(p4, lambda q: _part(2, q))))
                 .otherwise(F.lit(None).cast(T.ArrayType(PART))))

    return _let(checked, pick)


def _depth_parses(kind: Column, coords: Column, point_depth_one: bool) -> tuple:
    """from_json of the coordinate text at the depths the type can have (null otherwise)."""
    def at(depth, kinds):
        return F.when(kind.isin(*kinds), F.from_json(coords, _DEPTH_SCHEMA[depth]))
    d1 = at(1, ["Point"] if point_depth_one else [])
    d2 = at(2, (["LineString", "MultiPoint"] if point_depth_one else ["Point", "LineString", "MultiPoint"]))
    d3 = at(3, ["Polygon", "MultiLineString", "MultiPoint"])
    d4 = at(4, ["MultiPolygon"])
    return d1, d2, d3, d4


def _bbox(parts: Column) -> Column:
    pts = F.flatten(F.flatten(F.transform(parts, lambda p: p["rings"])))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.when(F.size(pts) > 0, F.struct(
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax")))


def _geometry(kind: Column, parts: Column) -> Column:
    return F.when(parts.isNotNull(), F.struct(
        kind.alias("type"), parts.alias("parts"), _bbox(parts).cast(BBOX).alias("bbox")))


def _let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable so ``body`` can use it several times without
    repeating its expression in the plan (a one-element ``transform``)."""
    return F.transform(F.array(value), body)[0]



def _member_parts(members: Column, point_depth_one: bool) -> Column:
    """Parts of each member struct<kind, coords, empty>; null entries for unreadable members."""
    depths = F.transform(members, lambda m: F.struct(
        m["kind"].alias("kind"), m["empty"].alias("empty"),
        *[d.alias(f"d{i + 1}") for i, d in enumerate(_depth_parses(m["kind"], m["coords"], point_depth_one))]))
    return F.transform(depths, lambda d: F.when(d["empty"] & d["kind"].isNotNull(),
                                                  F.array().cast(T.ArrayType(PART)))
                       .otherwise(_parts_from_depths(d["kind"], d["d1"], d["d2"], d["d3"], d["d4"],
                                                     point_depth_one)))


def _assemble(kind: Column, member_parts: Column, ok: Column) -> Column:
    parts = F.when(ok & F.forall(member_parts, lambda p: p.isNotNull()), F.flatten(member_parts))
    return _let(parts, lambda p: _geometry(kind, p))


# ----------------------------------------------------------------------------
# WKT


def _wkt_keyword(text: Column) -> Column:
    return F.regexp_extract(text, r"^([A-Z]+)", 1)


def _type_name(keyword: Column) -> Column:
    names = F.create_map(*[F.lit(v) for kv in TYPE_NAMES.items() for v in kv])
    return F.try_element_at(names, keyword)


def _wkt_body_to_json(body: Column) -> Column:
    pairs = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", "[$1,$2]")
    return F.translate(pairs, "()", "[]")


def _wkt_member(m: Column) -> Column:
    """struct<kind, coords, empty> of one WKT geometry (upper-case, trimmed, not a collection)."""
    kind = _type_name(_wkt_keyword(m))
    body = F.regexp_extract(m, r"^[A-Z]+\s*(\(.*\))$", 1)
    coords = F.when(body.rlike(r"^[()0-9.,eE+\-\s]+$"), _wkt_body_to_json(body))
    return F.struct(F.when(kind != "GeometryCollection", kind).alias("kind"), coords.alias("coords"),
                    m.rlike(r"^[A-Z]+\s+EMPTY$").alias("empty"))


_NESTED = "array<struct<text: string, rise: int>>"


def _wkt_members(body: Column) -> Column:
    """The simple geometries in a collection's text, and by how many inner collections each one changes the depth."""
    text = F.regexp_replace(F.regexp_replace(body, r" (?=\))", ""), "GEOMETRYCOLLECTION EMPTY", "POINT EMPTY")
    count = lambda t, mark: F.length(t) - F.length(F.replace(t, F.lit(mark)))

    def member(m):
        inner = F.regexp_replace(m, r"^(?:GEOMETRYCOLLECTION ?\( ?)+", "")
        opened = (count(m, "(") - count(inner, "(")).cast("int")
        closed = (count(inner, ")") - count(inner, "(")).cast("int")
        return F.struct(F.when(closed >= 0, F.substring(inner, F.lit(1), F.length(inner) - closed)).alias("text"),
                        (opened - closed).alias("rise"))

    return F.transform(F.split(text, r", ?(?=[A-Z])"), member).cast(_NESTED)


def parse_wkt(wkt: Column | str) -> Column:
    """Geometry column from WKT text: the seven types, keywords in any case.

    Rings must be closed with at least four positions and lines need two.
    Anything else gives null.  A collection's members, those of collections
    inside it included, are flattened into its parts.
    """
    wkt = F.col(wkt) if isinstance(wkt, str) else wkt

    def body(t):
        kw = _wkt_keyword(t)
        is_gc = kw == "GEOMETRYCOLLECTION"
        gc_body = F.regexp_extract(t, r"^GEOMETRYCOLLECTION\s*\((.*)\)$", 1)
        gc_empty = t.rlike(r"^GEOMETRYCOLLECTION\s+EMPTY$")
        texts = (F.when(is_gc & gc_empty, F.array().cast(_NESTED))
                  .when(is_gc, _wkt_members(gc_body))
                  .otherwise(F.array(F.struct(t.alias("text"), F.lit(0).alias("rise")))))

        def assemble(found):
            members = F.transform(found, lambda m: _wkt_member(F.trim(m["text"])))
            # Brackets of inner collections must open before they close.
            depth = F.aggregate(found, F.lit(0), lambda d, m: F.when(d < 0, d).otherwise(d + m["rise"]))
            ok = (~is_gc | gc_empty | (F.length(gc_body) > 0)) & (depth == 0)
            return _assemble(_type_name(kw), _member_parts(members, point_depth_one=False), ok)

        return _let(texts, assemble)

    return _let(_plain_wkt(wkt), body)


def _plain_wkt(wkt: Column) -> Column:
    """Upper-case WKT with single spaces and numbers as JSON has them; null if its brackets do not balance."""
    text = F.trim(F.regexp_replace(F.upper(wkt), r"\s+", " "))
    numbers = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        text, r"(^|[ (,])\+(?=[0-9.])", "$1"), r"(?<![0-9])\.(?=[0-9])", "0."), r"(?<=[0-9])\.(?![0-9])", ".0")
    text = F.when(text.rlike(r"\+|(?<![0-9])\.|\.(?![0-9])"), numbers).otherwise(text)
    return F.when(F.length(F.replace(text, F.lit("("))) == F.length(F.replace(text, F.lit(")"))), text)


# ----------------------------------------------------------------------------
# GeoJSON

_GEOJSON_SCHEMA = "struct<type:string,coordinates:string,geometries:array<string>>"


def _geojson_kind(kind: Column) -> Column:
    return F.when(_type_name(F.upper(kind)) == kind, kind)


def _geojson_member(o: Column) -> Column:
    kind = _geojson_kind(o["type"])
    empty = (kind != "Point") & (F.regexp_replace(o["coordinates"], r"\s", "") == "[]")
    return F.struct(F.when(kind != "GeometryCollection", kind).alias("kind"),
                    o["coordinates"].alias("coords"), empty.alias("empty"))


def parse_geojson(text: Column | str) -> Column:
    """Geometry column from GeoJSON geometry text; null when absent, JSON null or unreadable.

    A Point needs a coordinates array of at least two numbers (extra numbers are
    ignored); other types need correctly nested positions and closed rings.
    Collection members are flattened, one level deep.
    """
    text = F.col(text) if isinstance(text, str) else text

    def body(o):
        kind = _geojson_kind(o["type"])
        is_gc = kind == "GeometryCollection"
        objs = F.when(is_gc, F.transform(o["geometries"], lambda g: F.from_json(g, _GEOJSON_SCHEMA))) \
            .otherwise(F.array(o))
        members = F.transform(objs, _geojson_member)
        ok = kind.isNotNull() & (~is_gc | o["geometries"].isNotNull())
        return _assemble(kind, _member_parts(members, point_depth_one=True), ok)

    # As the only element of an array, a text with anything behind its object is a syntax error.
    strict = {"allowSingleQuotes": "false"}
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{_GEOJSON_SCHEMA}>", strict)
    general = _let(F.when(F.size(whole) == 1, F.get(whole, 0)), body)
    # Fast path without lambdas for the common case, a plain Point.
    points = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<type:string,coordinates:array<double>>>", strict)
    pt = F.when(F.size(points) == 1, F.get(points, 0))
    coords = pt["coordinates"]
    c = [F.get(coords, 0), F.get(coords, 1)]
    fast_ok = (pt["type"] == "Point") & coords.isNotNull() & (F.size(coords) >= 2) & c[0].isNotNull() & c[1].isNotNull() & \
        ~F.isnan(c[0]) & ~F.isnan(c[1]) & (F.abs(c[0]) < float("inf")) & (F.abs(c[1]) < float("inf"))
    pos = F.struct(c[0].alias("x"), c[1].alias("y"))
    fast = F.struct(F.lit("Point").alias("type"),
                    F.array(F.struct(F.lit(0).alias("dim"), F.array(F.array(pos)).alias("rings"))).alias("parts"),
                    F.struct(c[0].alias("xmin"), c[1].alias("ymin"), c[0].alias("xmax"), c[1].alias("ymax"))
                    .alias("bbox"))
    return F.when(F.coalesce(fast_ok, F.lit(False)), fast).otherwise(general)


# ----------------------------------------------------------------------------
# export


def _xy_text(p: Column) -> Column:
    return F.concat(p["x"].cast("string"), F.lit(" "), p["y"].cast("string"))


def _path_text(path: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(path, _xy_text), ", "), F.lit(")"))


def _rings_text(rings: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(rings, _path_text), ", "), F.lit(")"))


def _part_wkt(p: Column) -> Column:
    return (F.when(p["dim"] == 0, F.concat(F.lit("POINT "), _path_text(p["rings"][0])))
             .when(p["dim"] == 1, F.concat(F.lit("LINESTRING "), _path_text(p["rings"][0])))
             .otherwise(F.concat(F.lit("POLYGON "), _rings_text(p["rings"]))))


def to_wkt(geom: Column | str) -> Column:
    """WKT text of a geometry column; null stays null."""
    g = F.col(geom) if isinstance(geom, str) else geom
    parts = g["parts"]
    kind = g["type"]
    keyword = F.upper(kind)
    first = parts[0]
    body = (F.when(kind == "Point", _path_text(first["rings"][0]))
             .when(kind == "LineString", _path_text(first["rings"][0]))
             .when(kind == "Polygon", _rings_text(first["rings"]))
             .when(kind == "MultiPoint", F.concat(F.lit("("), F.array_join(
                 F.transform(parts, lambda p: _path_text(p["rings"][0])), ", "), F.lit(")")))
             .when(kind == "MultiLineString", F.concat(F.lit("("), F.array_join(
                 F.transform(parts, lambda p: _path_text(p["rings"][0])), ", "), F.lit(")")))
             .when(kind == "MultiPolygon", F.concat(F.lit("("), F.array_join(
                 F.transform(parts, lambda p: _rings_text(p["rings"])), ", "), F.lit(")")))
             .otherwise(F.concat(F.lit("("), F.array_join(F.transform(parts, _part_wkt), ", "), F.lit(")"))))
    return F.when(g.isNotNull(), F.when(F.size(parts) == 0, F.concat(keyword, F.lit(" EMPTY")))
                  .otherwise(F.concat(keyword, F.lit(" "), body)))


def _xy_array(path: Column) -> Column:
    return F.transform(path, lambda p: F.array(p["x"], p["y"]))


def _coords_json(kind: Column, parts: Column) -> Column:
    first = parts[0]
    empty = F.lit("[]")
    point = F.to_json(F.array(first["rings"][0][0]["x"], first["rings"][0][0]["y"]))
    return (F.when(F.size(parts) == 0, empty)
             .when(kind == "Point", point)
             .when(kind == "LineString", F.to_json(_xy_array(first["rings"][0])))
             .when(kind == "Polygon", F.to_json(F.transform(first["rings"], _xy_array)))
             .when(kind == "MultiPoint", F.to_json(F.transform(
                 parts, lambda p: F.array(p["rings"][0][0]["x"], p["rings"][0][0]["y"]))))
             .when(kind == "MultiLineString", F.to_json(F.transform(parts, lambda p: _xy_array(p["rings"][0]))))
             .when(kind == "MultiPolygon", F.to_json(F.transform(
                 parts, lambda p: F.transform(p["rings"], _xy_array)))))


def _part_geojson(p: Column) -> Column:
    dim = p["dim"]
    kind = F.when(dim == 0, "Point").when(dim == 1, "LineString").otherwise("Polygon")
    return F.concat(F.lit('{"type":"'), kind, F.lit('","coordinates":'),
                    _coords_json(kind, F.array(p)), F.lit("}"))


def to_geojson(geom: Column | str) -> Column:
    """GeoJSON geometry text: same type, parts, rings and vertex order; null stays null."""
    g = F.col(geom) if isinstance(geom, str) else geom
    kind = g["type"]
    gc = F.concat(F.lit('{"type":"GeometryCollection","geometries":['),
                  F.array_join(F.transform(g["parts"], _part_geojson), ","), F.lit("]}"))
    plain = F.concat(F.lit('{"type":"'), kind, F.lit('","coordinates":'),
                     _coords_json(kind, g["parts"]), F.lit("}"))
    return F.when(g.isNotNull(), F.when(kind == "GeometryCollection", gc).otherwise(plain))


# ----------------------------------------------------------------------------
# measures


def _ring_sums(ring: Column) -> Column:
    """Shoelace terms of a ring relative to its first vertex: (2A, 6A*cx', 6A*cy')."""
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    n = F.size(ring)
    a = F.slice(ring, 1, n - 1)
    b = F.slice(ring, 2, n - 1)

    def term(p, q):
        px, py = p["x"] - x0, p["y"] - y0
        qx, qy = q["x"] - x0, q["y"] - y0
        cross = px * qy - qx * py
        return F.struct(cross.alias("a"), ((px + qx) * cross).alias("cx"), ((py + qy) * cross).alias("cy"))

    terms = F.zip_with(a, b, term)
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    return F.aggregate(terms, zero, lambda acc, t: F.struct(
        (acc["a"] + t["a"]).alias("a"), (acc["cx"] + t["cx"]).alias("cx"), (acc["cy"] + t["cy"]).alias("cy")))


def _signed_area2(ring: Column) -> Column:
    return _ring_sums(ring)["a"]


def _part_area(part: Column) -> Column:
    rings = part["rings"]
    shell = F.abs(_signed_area2(rings[0]))
    holes = F.aggregate(F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))), F.lit(0.0),
                        lambda acc, r: acc + F.abs(_signed_area2(r)))
    return F.when(part["dim"] == 2, (shell - holes) / 2.0).otherwise(F.lit(0.0))


def area(geom: Column | str) -> Column:
    """Planar area: shells minus holes summed over polygon parts; 0 for points and lines."""
    g = F.col(geom) if isinstance(geom, str) else geom
    return F.when(g.isNotNull(), F.aggregate(g["parts"], F.lit(0.0), lambda acc, p: acc + _part_area(p)))


def _segments_length(path: Column) -> Column:
    n = F.size(path)
    return F.zip_with(F.slice(path, 1, n - 1), F.slice(path, 2, n - 1),
                      lambda p, q: F.struct(
                          F.sqrt((q["x"] - p["x"]) * (q["x"] - p["x"]) + (q["y"] - p["y"]) * (q["y"] - p["y"])).alias("l"),
                          ((p["x"] + q["x"]) / 2.0).alias("mx"), ((p["y"] + q["y"]) / 2.0).alias("my")))


def centroid(geom: Column | str) -> Column:
    """Centre of mass of the highest-dimension parts: struct<x, y>, null when empty or null.

    Polygons weigh by area (holes subtract), lines by segment length, points
    count equally.  A polygon set of zero area falls back to its ring lengths.
    """
    g = F.col(geom) if isinstance(geom, str) else geom
    parts = g["parts"]
    top = F.array_max(F.transform(parts, lambda p: p["dim"]))

    # polygons: sum over rings of signed terms, shells positive and holes negative
    def ring_terms(p):
        rings = p["rings"]
        return F.transform(rings, lambda r, i: F.struct(
            r[0]["x"].alias("x0"), r[0]["y"].alias("y0"), _ring_sums(r).alias("s"),
            F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign")))

    polys = F.flatten(F.transform(F.filter(parts, lambda p: p["dim"] == 2), ring_terms))

    def oriented(t):
        s = t["s"]
        sgn = F.signum(s["a"]) * t["sign"]
        a2 = F.abs(s["a"]) * t["sign"]
        return F.struct(a2.alias("a2"),
                        (sgn * s["cx"] + a2 * 3.0 * t["x0"]).alias("mx"),
                        (sgn * s["cy"] + a2 * 3.0 * t["y0"]).alias("my"))

    zero3 = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    poly_sum = F.aggregate(F.transform(polys, oriented), zero3, lambda acc, t: F.struct(
        (acc["a2"] + t["a2"]).alias("a2"), (acc["mx"] + t["mx"]).alias("mx"), (acc["my"] + t["my"]).alias("my")))
    poly_c = F.struct((poly_sum["mx"] / (3.0 * poly_sum["a2"])).alias("x"),
                      (poly_sum["my"] / (3.0 * poly_sum["a2"])).alias("y"))

    paths = F.flatten(F.transform(F.filter(parts, lambda p: p["dim"] >= 1), lambda p: p["rings"]))
    segs = F.flatten(F.transform(paths, _segments_length))
    zero_l = F.struct(F.lit(0.0).alias("l"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    line_sum = F.aggregate(segs, zero_l, lambda acc, s: F.struct(
        (acc["l"] + s["l"]).alias("l"), (acc["mx"] + s["mx"] * s["l"]).alias("mx"),
        (acc["my"] + s["my"] * s["l"]).alias("my")))
    line_c = F.struct((line_sum["mx"] / line_sum["l"]).alias("x"), (line_sum["my"] / line_sum["l"]).alias("y"))

    pts = F.flatten(F.flatten(F.transform(parts, lambda p: p["rings"])))
    n = F.size(pts)
    pt_c = F.struct((F.aggregate(pts, F.lit(0.0), lambda acc, p: acc + p["x"]) / n).alias("x"),
                    (F.aggregate(pts, F.lit(0.0), lambda acc, p: acc + p["y"]) / n).alias("y"))

    return (F.when(g.isNull() | (F.size(parts) == 0), F.lit(None).cast(POSITION))
             .when((top == 2) & (poly_sum["a2"] != 0), poly_c)
             .when((top >= 1) & (line_sum["l"] > 0), line_c)
             .otherwise(pt_c))


def positions(geom: Column | str) -> Column:
    """All positions of a geometry, flattened: array<struct<x, y>>."""
    g = F.col(geom) if isinstance(geom, str) else geom
    return F.flatten(F.flatten(F.transform(g["parts"], lambda p: p["rings"])))


def counts(geom: Column | str) -> Column:
    """Structure counts: polygons, rings (shells plus holes) and positions."""
    g = F.col(geom) if isinstance(geom, str) else geom
    parts = g["parts"]
    polys = F.filter(parts, lambda p: p["dim"] == 2)
    ok = g.isNotNull()
    return F.struct(
        F.when(ok, F.size(polys)).alias("n_parts"),
        F.when(ok, F.aggregate(polys, F.lit(0), lambda acc, p: acc + F.size(p["rings"]))).alias("n_rings"),
        F.when(ok, F.size(positions(g))).alias("n_vertices"))


def bbox_overlaps(bbox: Column, xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Closed boxes share a point: a cheap, exact prefilter for every predicate but disjoint."""
    return (bbox["xmin"] <= xmax) & (bbox["xmax"] >= xmin) & (bbox["ymin"] <= ymax) & (bbox["ymax"] >= ymin)


# ----------------------------------------------------------------------------
# DataFrames


def with_parsed_geometry(df, text_col: str, fmt: str = "wkt", name: str = "geometry"):
    """Add a geometry column parsed from WKT (``fmt="wkt"``) or GeoJSON text.

    A geometry from WKT comes from an array of one element, exploded: Spark moves no filter or projection through
    that, so each text is parsed once however often later steps use it.  The short GeoJSON points gain nothing from it.
    """
    if fmt != "wkt":
        return df.withColumn(name, parse_geojson(text_col))
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(parse_wkt(text_col))).alias(name))
