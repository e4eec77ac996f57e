"""All turns here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from geosift.llm.conversations import repair, repair_report, span, whole

SCHEMA = "conv_id long, turn long, role string, text string, part int, cost string"


def every_edit(word):
    """The best of all edits with up to two insertions at each place, tried one by one."""
    best = None
    for gaps in product(range(3), repeat=len(word) + 1):
        for edits in product("KRD", repeat=len(word)):
            audit = "".join("I" * n + e for n, e in zip(gaps, edits)) + "I" * gaps[-1]
            roles, cost = [""], 5 * sum(gaps)
            for n, edit, turn in zip(gaps, edits, word):
                options = ["ua"] * n
                if edit == "D":
                    cost += 2
                elif turn == "-":
                    break
                else:
                    cost += 5 * turn.isupper() + (edit == "R")
                    options.append(turn.lower() if edit == "K" else "ua")
                roles = [r + o for r in roles for o in product(*options) for o in ["".join(o)]]
            else:
                roles = [r + "".join(o) for r in roles for o in product("ua", repeat=gaps[-1])]
                if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_edits_are_the_least_of_all():
    rng = random.Random(3)
    words = ["".join(rng.choice("suaxSUA-") for _ in range(rng.randint(1, 3))) for _ in range(60)] + ["suau", "uuaa", "aUsA"]
    for word in set(words):
        assert whole([span(word)]) == every_edit(word), word


def test_spans_can_be_cut_anywhere():
    rng = random.Random(4)
    for _ in range(60):
        word = "".join(rng.choice("suauaxSUA-") for _ in range(rng.randint(2, 90)))
        cut = sorted({0, len(word), *(rng.randrange(len(word)) for _ in range(4))})
        assert whole([span(word[a:b]) for a, b in zip(cut, cut[1:])]) == whole([span(word)])


def plainly(turns):
    """Report of one conversation, from a list of (turn, role, text) in table order."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    seen, word, faults = set(), "", []
    rows = [(n, r or "", t or "") for n, r, t in turns]
    for _, role, text in rows:
        ending = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        word += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, audit = whole([span(word)])
    lines, left, numbers = [], iter(rows), {n for n, _, _ in rows if n is not None}
    system = len(audit.replace("D", "")) % 2
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            lines.append(f"{role if edit == 'K' else ['user', 'assistant'][(len(lines) - system) % 2]}:{text}")
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in (
        "blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("partitions", [1, 13])
def test_conversations_match_a_plain_repair(spark, partitions):
    rng, convs = random.Random(partitions), {}
    texts = ["Yes.", "No!", "cut o", " \n", "", None, "Why?  ", "zwei\n", "Long. " * 5000]
    for conv in [None, *range(60)]:
        convs[conv] = [(rng.choice([None, i, i, i, i + 3]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                        rng.choice(texts) if rng.random() < 0.5 else f"Text {i}.") for i in range(rng.choice([1, 2, 6, 700 if conv == 7 else 9]))]
    convs[99] = [(1, "user", "")]
    convs[98] = [(4, "user", "The same.")] * 300
    rows = [(conv, *turn, 0, "clash") for conv, turns in convs.items() for turn in turns]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        with_parts = repair_report(spark.createDataFrame(rows, SCHEMA).coalesce(1))
        found = {r[0]: tuple(r[1:]) for r in with_parts.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {conv: plainly(turns) for conv, turns in convs.items()}


def test_repaired_turns_and_empty_tables(spark):
    turns = [(1, 1, "user", "Hi.", 0, ""), (1, 2, "user", "Well?", 0, ""), (1, 3, "assistant", "Yes.", 0, ""), (2, 1, "user", "", 0, "")]
    report, repaired = repair(spark.createDataFrame(turns, SCHEMA))
    assert [r.audit for r in report.orderBy("conv_id").collect()] == ["DKK", "D"]
    assert [tuple(r) for r in repaired.orderBy("position").collect()] == [(1, 0, "user", "Well?"), (1, 1, "assistant", "Yes.")]
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
