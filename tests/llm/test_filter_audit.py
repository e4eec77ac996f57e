from itertools import permutations

import duckdb

from geosift.llm.filter_audit import COUNTS, FILTER_INTERACTIONS_SQL, audit, failure_cells, filter_interactions

DOCS, LABELS = "doc_id long, text string, lang string, mask string, id int", "doc_id long, quality int, toxic int, part int"


def followed(rows, labels):
    """Every document through every order, one by one."""
    found, firsts = {}, {}
    for i, text, *_ in rows:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    for i, text, part, *_ in rows:
        text = text or ""
        words = text.split()
        fails = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": i is not None and i > firsts[text]}
        marks = [(q, t) for j, q, t, _ in labels if j == i and i is not None]
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                row, out = found.setdefault((part or "", order, step), dict.fromkeys(COUNTS, 0)), fails[letter] and not gone
                row["kept"] += not fails[letter] and not gone
                row["removed"] += out
                row["redundant"] += fails[letter] and gone
                row["unique_fails"] += fails[letter] and sum(fails.values()) == 1
                row["good_lost"] += out and any(q == 1 for q, _ in marks)
                row["toxic_lost"] += out and any(t == 1 for _, t in marks)
                gone = gone or fails[letter]
    return {key: tuple(row.values()) for key, row in found.items()}


def test_odd_rows_match_documents_followed_one_by_one(spark):
    clean = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", clean, clean, clean, "a " * 300, "A " * 300 + "#", clean + " $", clean + " X" * 40, clean.replace(" ", "\n"),
             "\x0b\x0b " + clean, "word " * 60_000, "é" * 40 + "AA"]
    rows = [(i, t, [None, "", "x", "y"][i % 4], "ABCDE", 0) for i, t in enumerate(texts)]
    rows += [(None, clean, "x", "", 0), (None, "only", "x", "", 0), (2, clean, "x", "", 0), (2, clean, "x", "", 0), (9, clean, "y", "", 0)]
    labels = [(i, i % 2, i % 3 == 0, 0) for i in range(0, 13, 2)] + [(2, 1, None, 0), (None, 1, 1, 0), (77, 1, 1, 0)]
    labels = [(i, q, t if t is None else int(t), p) for i, q, t, p in labels]
    out = audit(failure_cells(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)))
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in out.collect()}
    assert found == followed(rows, labels)


def test_empty_tables_give_no_rows_and_labels_may_be_missing(spark):
    docs, labels = spark.createDataFrame([(1, "a", "x", "", 0)], DOCS), spark.createDataFrame([], LABELS)
    assert audit(failure_cells(docs.limit(0), labels)).count() == 0
    assert audit(failure_cells(docs, labels)).count() == 600


def test_documents_match_reference_sql(spark, tables_dir_small):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir_small}/{name}.parquet')")
    out = filter_interactions(spark, tables_dir_small)
    expected = con.execute(FILTER_INTERACTIONS_SQL)
    assert out.columns == [c[0] for c in expected.description]
    assert sorted(map(tuple, out.collect())) == sorted(expected.fetchall())
