"""Repair of conversations to an optional system turn and then user and assistant by turns.

A conversation is parsed with a weighted grammar of edits: a turn can be kept, get
another role or go, and empty turns can be put in.  The grammar is in Chomsky normal form.
Its symbols are pairs of places in the pattern of roles, "what leads from p to q", with
the rules (p, q) -> (p, r) (r, q); inserted turns are closed over beforehand, so that no rule
makes an empty span.  Every span of turns has one cell per pair with the least (cost, edits),
and spans are combined bottom-up by length.  All ways to split a span give the same cells in
such a grammar, so one split per span is enough, and the spans of a long conversation are
parsed in different tasks before they are joined.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geosift.llm.common import batches
from geosift.session import checkpoint, ship_package

WHITE = " \t\n\x0b\x0c\r"
#: Places in the pattern: 0 start, 1 after the system turn, 2 after a user, 3 after an assistant.  0 and 3 may end it.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5

Cells = dict[tuple[int, int], tuple[int, str]]


def least(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    """The cheapest edits for each pair of places; of equally cheap ones the first in ASCII order."""
    cells: Cells = {}
    for pair, cell in found:
        if pair not in cells or cell < cells[pair]:
            cells[pair] = cell
    return cells


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans as one span."""
    return least(((p, q), (a + b, edits + more)) for (p, r), (a, edits) in left.items()
                 for (s, q), (b, more) in right.items() if r == s)


@functools.cache
def inserted() -> Cells:
    """What inserted turns alone can do; going round the pattern again never pays."""
    once = least([((p, p), (0, "")) for p in range(4)] + [
        ((p, q), (INSERT, "I")) for (p, role), q in STEPS.items() if role != "s"])
    return joined(once, joined(once, once))


@functools.lru_cache(1 << 17)
def short_span(turns: str) -> Cells:
    """Cells of a few turns.  A turn is the initial of its role, a capital if its text is cut off, or - if it must go."""
    if len(turns) > 1:
        half = len(turns) // 2
        return joined(short_span(turns[:half]), short_span(turns[half:]))
    edits = [((p, p), (DELETE, "D")) for p in range(4)]
    if turns != "-":
        extra = TRUNCATED if turns.isupper() else 0
        edits += [((p, q), (extra, "K")) for (p, role), q in STEPS.items() if role == turns.lower()]
        edits += [((p, q), (extra + REROLE, "R")) for (p, role), q in STEPS.items() if role != "s"]
    return joined(inserted(), least(edits))


def span(turns: str) -> Cells:
    """Cells of any number of turns, at least one."""
    spans = [short_span(turns[at:at + 8]) for at in range(0, len(turns), 8)]
    while len(spans) > 1:
        spans = [joined(*pair) if len(pair) == 2 else pair[0] for pair in (spans[i:i + 2] for i in range(0, len(spans), 2))]
    return spans[0]


def whole(spans: list[Cells]) -> tuple[int, str]:
    """Cost and edits of a conversation from the cells of its spans."""
    while len(spans) > 1:
        spans = [joined(*pair) if len(pair) == 2 else pair[0] for pair in (spans[i:i + 2] for i in range(0, len(spans), 2))]
    ends = joined(spans[0], inserted())
    return min(ends[0, q] for q in (0, 3) if (0, q) in ends)


def rows_of(tables: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in tables:
        yield from batch.to_pylist()


def parse_parts(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per part of a conversation: its cells and counts, and what the next part needs to know of its edges."""
    for (conv, part), turns in groupby(rows, key=lambda r: (r["conv"], r["part"])):
        out = dict(conv=conv, part=part, turns=0, illegal=0, distinct=0, blank=0, duplicate=0, truncated=0, first=None,
                   last=None, low=None, high=None)
        word = []
        for turn in turns:
            word.append(turn["symbol"])
            if out["turns"]:
                out["illegal"] += out["last"] + turn["initial"] not in ("su", "ua", "au")
            else:
                out["first"] = turn["initial"]
            if turn["turn"] is not None and turn["turn"] != out["high"]:
                out["distinct"] += 1
                out["low"] = turn["turn"] if out["low"] is None else out["low"]
                out["high"] = turn["turn"]
            out["last"] = turn["initial"]
            out["turns"] += 1
            if turn["fault"]:
                out[turn["fault"]] += 1
        yield out | {"cells": [dict(start=p, end=q, cost=c, edits=e) for (p, q), (c, e) in span("".join(word)).items()]}


def join_parts(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation: its report, and for each part the edits that fall to it."""
    for conv, found in groupby(rows, key=lambda r: r["conv"]):
        parts = list(found)
        cost, audit = whole([{(c["start"], c["end"]): (c["cost"], c["edits"]) for c in p["cells"]} for p in parts])
        total = {name: sum(p[name] for p in parts) for name in ("illegal", "distinct", "blank", "duplicate", "truncated")}
        for before, after in zip(parts, parts[1:]):
            total["illegal"] += before["last"] + after["first"] not in ("su", "ua", "au")
            total["distinct"] -= before["high"] is not None and before["high"] == after["low"]
        turns = [p for p in parts if p["low"] is not None]
        gaps = turns[-1]["high"] - turns[0]["low"] + 1 - total.pop("distinct") if turns else 0
        left, at, shares = len(audit) - audit.count("D"), 0, []
        system, position = left % 2, 0
        for part in parts:
            end, taken = at, 0
            while taken < part["turns"]:
                taken += audit[end] != "I"
                end += 1
            end = len(audit) if part is parts[-1] else end
            shares.append(dict(part=part["part"], edits=audit[at:end], position=position, system=system))
            position += end - at - audit.count("D", at, end)
            at = end
        yield dict(conv=conv, gaps=gaps, cost=cost, audit=audit, shares=shares, **total)


def edit_parts(rows: Iterator[dict]) -> Iterator[dict]:
    """The turns of the repaired conversation with their place, and the ``row`` whose text they keep."""
    for _, found in groupby(rows, key=lambda r: (r["conv"], r["part"])):
        share = next(found)
        position, system = share["position"], share["system"]
        for edit in share["edits"]:
            turn = next(found) if edit != "I" else None
            if edit != "D":
                role = turn["role"] if edit == "K" else ("user", "assistant")[(position - system) % 2]
                yield dict(conv=share["conv"], position=position, role=role, row=turn and turn["row"])
                position += 1


def stream(rows: DataFrame, work, ddl: str) -> DataFrame:
    """Run a generator of rows over sorted partitions; the column ``conv`` keeps its type."""
    schema = StructType([rows.schema["conv"], *StructType.fromDDL(ddl)])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda tables: batches(work(rows_of(tables)), arrow), schema)


def marked(turns: DataFrame) -> DataFrame:
    """Each turn's fault and its symbol for the parser.

    The first that applies counts: ``blank``, ``duplicate`` of an earlier turn's role and text, ``truncated`` (the
    last character ends no sentence).
    """
    last, initial = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1), F.substring("role", 1, 1)
    rows = turns.select("conv", "turn", "row", "role", initial.alias("initial"), last.alias("ending"),
                        F.sha2("text", 256).alias("digest"))
    repeated = rows.groupBy("conv", "role", "digest").agg(F.min(F.struct("turn", "row")).alias("first"), F.count("*").alias(
        "times")).where("times > 1").select(F.col("conv").alias("_conv"), F.col("role").alias("_role"),
                                            F.col("digest").alias("_digest"), F.col("first.row").alias("first_row"))
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("first_row") != F.col("row"), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    return rows.join(repeated, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (
        F.col("digest") == F.col("_digest")), "left").withColumn("fault", fault).select(
        "conv", "turn", "row", "role", "initial", "fault", F.when(F.col("fault") == "truncated", F.upper(known)).when(
            F.col("fault").isNotNull(), "-").otherwise(known).alias("symbol"))


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired conversations.

    The report has the id, ``gaps`` (turn numbers missing between the first and the last), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` (the initials of the edits keep, rerole, delete, insert in order).  The turns have the id,
    ``position`` (from 0), role and text; a conversation without any is left out.

    Turns are taken by number, null first, and as they lie in the table where numbers are equal.  A null
    role or text counts as empty, rows with a null id are one conversation, and other columns are ignored.
    No task holds a conversation: its turns are cut into parts, and only the edits, a letter a turn, come together.
    """
    ship_package(turns.sparkSession)
    rows = checkpoint(turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")))
    in_parts = checkpoint(marked(rows).repartitionByRange("conv", "turn", "row").withColumn("part", F.spark_partition_id()))
    cells = stream(
        in_parts.repartition("conv", "part").sortWithinPartitions("conv", "part", "turn", "row"), parse_parts,
        "part int, turns long, illegal long, distinct long, blank long, duplicate long, truncated long, first string, "
        "last string, low long, high long, cells array<struct<start int, end int, cost long, edits string>>")
    found = checkpoint(stream(
        cells.repartition("conv").sortWithinPartitions("conv", "part"), join_parts,
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "shares array<struct<part int, edits string, position long, system int>>"))
    shares = found.select("conv", F.inline("shares")).withColumn("row", F.lit(-1).cast("long"))
    edited = stream(
        in_parts.select("conv", "part", "turn", "row", "role").unionByName(shares, allowMissingColumns=True)
        .repartition("conv", "part").sortWithinPartitions("conv", "part", F.col("row") >= 0, "turn", "row"), edit_parts,
        "position long, role string, row long")
    repaired = edited.join(rows.select("row", "text"), "row", "left").select(
        F.col("conv").alias(conv_col), "position", "role", F.coalesce("text", F.lit("")).alias("text"))
    return found.drop("shares").withColumnRenamed("conv", conv_col), repaired


def digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``.

    Such a digest takes a conversation's bytes in order, so its turns pass through one task, one at a time.
    """

    def work(rows: Iterator[dict]) -> Iterator[dict]:
        for conv, turns in groupby(rows, key=lambda r: r["conv"]):
            digest = hashlib.sha256()
            for turn in turns:
                digest.update(f"{chr(10) if turn['position'] else ''}{turn['role']}:{turn['text']}".encode())
            yield dict(conv=conv, repaired_sha256=digest.hexdigest())

    rows = repaired.withColumnRenamed(id_col, "conv").repartition("conv").sortWithinPartitions("conv", "position")
    return stream(rows, work, "repaired_sha256 string").withColumnRenamed("conv", id_col)


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of ``repair`` with a digest of each repaired conversation; none left gives that of an empty text."""
    report, repaired = repair(turns)
    digest = digests(repaired).withColumnRenamed("conv_id", "_conv")
    return report.join(digest, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
