"""Relations found edge by edge, against the JTS library on made-up shapes that meet in every way."""

import random
from itertools import combinations

import pytest

from geosift.operators import layers
from geosift.operators.contacts import area_contacts, line_contacts
from tests.jts_oracle import Jts


def parsed(spark, shapes):
    rows = spark.createDataFrame(list(enumerate(shapes)), "id long, wkt string")
    return layers.materialize(layers.with_geometry(rows, "wkt").select("id", "geometry"))


def ring(points):
    return "(" + ", ".join(f"{x} {y}" for x, y in [*points, points[0]]) + ")"


def random_area(rng):
    x, y, n = rng.randint(0, 6), rng.randint(0, 6), rng.randint(1, 3)
    square = [(x, y), (x + n, y), (x + n, y + n), (x, y + n)]
    kind = rng.randrange(6)
    if kind == 0:  # a vertex more on an edge, and clockwise
        return f"POLYGON({ring([square[0], (x + n / 2, y), *square[1:]][::-1])})"
    if kind == 1:  # with a hole
        return f"POLYGON({ring([(x, y), (x + 4, y), (x + 4, y + 4), (x, y + 4)])}, {ring([(x + 1, y + 1), (x + 3, y + 1), (x + 3, y + 3), (x + 1, y + 3)])})"
    if kind == 2:  # two parts that touch at a corner
        return f"MULTIPOLYGON(({ring(square)}), ({ring([(x + n, y + n), (x + n + 1, y + n), (x + n + 1, y + n + 1), (x + n, y + n + 1)])}))"
    if kind == 3:  # L
        return f"POLYGON({ring([(x, y), (x + 2, y), (x + 2, y + 1), (x + 1, y + 1), (x + 1, y + 3), (x, y + 3)])})"
    if kind == 4:
        return f"POLYGON({ring(square)})"
    while True:
        a, b, c = [(rng.randint(0, 8), rng.randint(0, 8)) for _ in range(3)]
        if (b[0] - a[0]) * (c[1] - a[1]) != (b[1] - a[1]) * (c[0] - a[0]):
            return f"POLYGON({ring([a, b, c])})"


def random_line(rng):
    lines = []
    for _ in range(rng.choice([1, 1, 1, 2])):
        points = [(rng.randint(0, 4), rng.randint(0, 4))]
        for _ in range(rng.randint(1, 4)):
            dx, dy = rng.choice([(1, 0), (0, 1), (1, 1), (2, 0), (0, -1), (-1, 0), (2, 1), (-1, 2)])
            points.append((points[-1][0] + dx, points[-1][1] + dy))
        if rng.random() < 0.2:
            points.append(points[0])
        lines.append("(" + ", ".join(f"{x} {y}" for x, y in points) + ")")
    return f"MULTILINESTRING({', '.join(lines)})"


def test_areas_meet_as_in_jts(spark):
    rng = random.Random(8)
    shapes = [random_area(rng) for _ in range(90)]
    jts = Jts(spark)
    read, want = [jts.read(s) for s in shapes], {}
    for i, j in combinations(range(len(read)), 2):
        matrix = jts.relate(read[i], read[j])
        if matrix[0] != "F" or read[i].intersects(read[j]):
            want[i, j] = (matrix[0] != "F", read[i].getBoundary().intersection(read[j].getBoundary()).getLength() > 0)
    got = {(r.left_id, r.right_id): (r.overlap, r.shares_edge) for r in area_contacts(parsed(spark, shapes), "id").collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert {k for k, v in got.items() if not v[0] and v[1]} == {k for k, v in want.items() if not v[0] and v[1]}


def test_lines_meet_as_in_jts(spark):
    rng = random.Random(9)
    shapes = [random_line(rng) for _ in range(110)]
    jts = Jts(spark)
    read, want = [jts.read(s) for s in shapes], {}
    for i, j in combinations(range(len(read)), 2):
        a, b = read[i], read[j]
        if a.intersects(b):
            want[i, j] = ("equals" if a.covers(b) and b.covers(a) else "contains" if a.covers(b) else "within" if b.covers(a)
                          else "overlaps" if a.intersection(b).getLength() > 0 else "touches" if jts.relate(a, b)[0] == "F" else "crosses")
    got = {(r.left_id, r.right_id): r.relation for r in line_contacts(parsed(spark, shapes), "id").collect()}
    assert got == want


@pytest.mark.parametrize("lowered", [0, 0.25])
def test_very_detailed_areas_share_a_border(spark, lowered):
    """Two areas on either side of a border with 30,000 corners; if the upper one is lowered, they overlap."""
    border = [(i / 8, (i % 2) / 2) for i in range(30_000)]
    low = [*border, (border[-1][0], -9), (0, -9)]
    high = [*[(x, y - lowered) for x, y in border], (border[-1][0], 9), (0, 9)]
    found = area_contacts(parsed(spark, [f"POLYGON({ring(low)})", f"POLYGON({ring(high)})"]), "id").collect()
    assert [r.overlap for r in found] == [lowered > 0] and found[0].shares_edge
