"""WKT geometry as plain Python values, for the SQL constructor ``ST_GeomFromWKT``.

Accepts the seven geometry types in any case, with collections nested to any
depth; see ``geosift.functions.geometry`` for the struct it returns.
"""

from __future__ import annotations

import re
from collections import deque

from geosift.functions.geometry import TYPE_NAMES

_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_TOKEN = re.compile(rf"\s*([A-Za-z]+|[(),]|{_NUMBER}(?![\w.]))")
_TEXT = re.compile(rf"(?:{_TOKEN.pattern})*\s*")


def read_wkt(text: str | None) -> dict | None:
    """The geometry struct as a dict; None for a missing or unreadable text."""
    if text is None or not _TEXT.fullmatch(text):
        return None
    tokens = deque(_TOKEN.findall(text))
    try:
        kind, parts = _geometry(tokens)
    except (IndexError, KeyError, ValueError):
        return None
    if tokens:
        return None
    points = [p for _, rings in parts for ring in rings for p in ring]
    xs, ys = [p[0] for p in points], [p[1] for p in points]
    return {"type": kind,
            "parts": [{"dim": dim, "rings": [[{"x": x, "y": y} for x, y in ring] for ring in rings]} for dim, rings in parts],
            "bbox": {"xmin": min(xs), "ymin": min(ys), "xmax": max(xs), "ymax": max(ys)} if points else None}


def _listed(tokens: deque, item) -> list:
    """Items between brackets, separated by commas."""
    _expect(tokens.popleft() == "(")
    items = [item(tokens)]
    while (mark := tokens.popleft()) == ",":
        items.append(item(tokens))
    _expect(mark == ")")
    return items


def _expect(ok: bool) -> None:
    if not ok:
        raise ValueError


def _position(tokens: deque) -> tuple[float, float]:
    x, y = float(tokens.popleft()), float(tokens.popleft())
    _expect(abs(x) < float("inf") and abs(y) < float("inf"))
    return x, y


def _path(tokens: deque) -> list:
    return _listed(tokens, _position)


def _line(tokens: deque) -> tuple:
    path = _path(tokens)
    _expect(len(path) >= 2)
    return 1, [path]


def _polygon(tokens: deque) -> tuple:
    rings = _listed(tokens, _path)
    _expect(all(len(r) >= 4 and r[0] == r[-1] for r in rings))
    return 2, rings


def _point(tokens: deque) -> tuple:
    path = _path(tokens) if tokens[0] == "(" else [_position(tokens)]
    _expect(len(path) == 1)
    return 0, [path]


def _geometry(tokens: deque) -> tuple[str, list]:
    kind = TYPE_NAMES[tokens.popleft().upper()]
    if tokens and tokens[0].upper() == "EMPTY":
        tokens.popleft()
        return kind, []
    if kind == "GeometryCollection":
        return kind, [part for _, parts in _listed(tokens, _geometry) for part in parts]
    item = {"Point": _point, "LineString": _line, "Polygon": _polygon}[kind.removeprefix("Multi")]
    if kind.startswith("Multi"):
        return kind, _listed(tokens, item)
    _expect(tokens[0] == "(")
    return kind, [item(tokens)]
