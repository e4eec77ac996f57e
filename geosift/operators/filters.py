"""Attribute predicates that run in Spark and can also be sent to a search service.

A predicate is a small tree.  ``column()`` gives the Spark ``Column`` that
decides the rows, with SQL three-valued logic.  ``cql2(types)`` gives the
CQL2-JSON text a search service understands, or ``None`` when the predicate
(or any part of it) cannot be sent without risking lost rows.  A filter sent
to a source only narrows what is fetched; Spark always re-applies
``column()`` to the typed rows.

Sending is conservative because the source compares raw JSON values while
Spark compares typed ones: integer comparisons are widened to the range of raw
numbers that round to a matching integer, and tests that typing can change
(``IS NULL``, negations) are not sent unless the caller vouches for the data.
"""

from __future__ import annotations

import datetime as _dt
import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal_json(value: Any) -> Any:
    if value is None or isinstance(value, (bool, int, float, str)):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        stamp = value.astimezone(_dt.timezone.utc).isoformat(timespec="microseconds")
        return {"timestamp": stamp.replace("+00:00", "Z")}
    if isinstance(value, _dt.date):
        return {"date": value.isoformat()}
    return str(value)


def escape_like(text: str) -> str:
    """Escape LIKE wildcards so the text matches literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


class Predicate:
    """Base class: a predicate tree node."""

    def column(self) -> Column:
        raise NotImplementedError

    def cql2(self, types: dict[str, str] | None = None, trusted: bool = False) -> dict | None:
        return None

    def __and__(self, other: Predicate) -> Predicate:
        return And(self, other)

    def __or__(self, other: Predicate) -> Predicate:
        return Or(self, other)

    def __invert__(self) -> Predicate:
        return Not(self)


def _prop(name: str) -> dict:
    return {"property": name}


@dataclass(frozen=True)
class Compare(Predicate):
    name: str
    op: str
    value: Any

    def column(self) -> Column:
        c = F.col(self.name)
        v = F.lit(self.value)
        return {"=": c == v, ">": c > v, ">=": c >= v, "<": c < v, "<=": c <= v}[self.op]

    def cql2(self, types=None, trusted=False):
        if self.value is None:
            return None
        kind = (types or {}).get(self.name)
        if kind == "int" and isinstance(self.value, (int, float)) and not isinstance(self.value, bool):
            return _widen_integer(self.name, self.op, self.value)
        return {"op": self.op, "args": [_prop(self.name), _literal_json(self.value)]}


def _widen_integer(name: str, op: str, value: float) -> dict:
    """Raw numbers that round half up to an integer n lie in [n - 0.5, n + 0.5)."""
    p = _prop(name)
    if op == "=":
        if value != math.floor(value):
            return {"op": "=", "args": [p, value]}
        return {"op": "and", "args": [{"op": ">=", "args": [p, value - 0.5]},
                                      {"op": "<", "args": [p, value + 0.5]}]}
    if op in (">", ">="):
        n = math.floor(value) + 1 if op == ">" else math.ceil(value)
        return {"op": ">=", "args": [p, n - 0.5]}
    n = math.ceil(value) - 1 if op == "<" else math.floor(value)
    return {"op": "<", "args": [p, n + 0.5]}


def Eq(name, value):
    return Compare(name, "=", value)


def Gt(name, value):
    return Compare(name, ">", value)


def Ge(name, value):
    return Compare(name, ">=", value)


def Lt(name, value):
    return Compare(name, "<", value)


def Le(name, value):
    return Compare(name, "<=", value)


@dataclass(frozen=True)
class EqNullSafe(Predicate):
    name: str
    value: Any

    def column(self) -> Column:
        return F.col(self.name).eqNullSafe(F.lit(self.value))

    def cql2(self, types=None, trusted=False):
        if self.value is None:
            return IsNull(self.name).cql2(types, trusted)
        return Compare(self.name, "=", self.value).cql2(types, trusted)


@dataclass(frozen=True)
class In(Predicate):
    name: str
    values: tuple

    def column(self) -> Column:
        return F.col(self.name).isin(list(self.values))

    def cql2(self, types=None, trusted=False):
        vals = [v for v in self.values if v is not None]
        if (types or {}).get(self.name) == "int":
            return Or(*[Compare(self.name, "=", v) for v in vals]).cql2(types, trusted) if vals else None
        return {"op": "in", "args": [_prop(self.name), [_literal_json(v) for v in vals]]}


@dataclass(frozen=True)
class IsNull(Predicate):
    name: str

    def column(self) -> Column:
        return F.col(self.name).isNull()

    def cql2(self, types=None, trusted=False):
        # Typing turns wrong-kind raw values into nulls, so the source cannot
        # see every typed null unless the data is vouched for.
        return {"op": "isNull", "args": [_prop(self.name)]} if trusted else None


@dataclass(frozen=True)
class IsNotNull(Predicate):
    name: str

    def column(self) -> Column:
        return F.col(self.name).isNotNull()

    def cql2(self, types=None, trusted=False):
        return {"op": "not", "args": [{"op": "isNull", "args": [_prop(self.name)]}]}


@dataclass(frozen=True)
class StartsWith(Predicate):
    name: str
    text: str

    def column(self) -> Column:
        return F.col(self.name).startswith(self.text)

    def cql2(self, types=None, trusted=False):
        return {"op": "like", "args": [_prop(self.name), escape_like(self.text) + "%"]}


@dataclass(frozen=True)
class EndsWith(Predicate):
    name: str
    text: str

    def column(self) -> Column:
        return F.col(self.name).endswith(self.text)

    def cql2(self, types=None, trusted=False):
        return {"op": "like", "args": [_prop(self.name), "%" + escape_like(self.text)]}


@dataclass(frozen=True)
class Contains(Predicate):
    name: str
    text: str

    def column(self) -> Column:
        return F.col(self.name).contains(self.text)

    def cql2(self, types=None, trusted=False):
        return {"op": "like", "args": [_prop(self.name), "%" + escape_like(self.text) + "%"]}


class And(Predicate):
    def __init__(self, *children: Predicate):
        self.children = children

    def column(self) -> Column:
        out = self.children[0].column()
        for child in self.children[1:]:
            out = out & child.column()
        return out

    def cql2(self, types=None, trusted=False):
        # A conjunction may send the parts it can: the rest only narrows less.
        parts = [c.cql2(types, trusted) for c in self.children]
        parts = [p for p in parts if p is not None]
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else {"op": "and", "args": parts}


class Or(Predicate):
    def __init__(self, *children: Predicate):
        self.children = children

    def column(self) -> Column:
        out = self.children[0].column()
        for child in self.children[1:]:
            out = out | child.column()
        return out

    def cql2(self, types=None, trusted=False):
        parts = [c.cql2(types, trusted) for c in self.children]
        if not parts or any(p is None for p in parts):
            return None
        return parts[0] if len(parts) == 1 else {"op": "or", "args": parts}


class Not(Predicate):
    def __init__(self, child: Predicate):
        self.child = child

    def column(self) -> Column:
        return ~self.child.column()

    def cql2(self, types=None, trusted=False):
        # Negating a widened or partial translation could drop rows; only an
        # exact translation of trusted data may be negated.
        if not trusted:
            return None
        inner = self.child.cql2(types, trusted)
        return None if inner is None else {"op": "not", "args": [inner]}


def apply(df, predicate: Predicate):
    """Keep the rows of ``df`` for which the predicate is true."""
    return df.where(predicate.column())
