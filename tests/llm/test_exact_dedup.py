import hashlib
import re

from pyspark.sql import functions as F

from geosift.llm.exact_dedup import duplicate_groups, exact_duplicates, without_duplicates

SCHEMA = "doc_id long, text string, keep_id string, _text string"


def expected(rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    groups = {}
    for i, t in norm.items():
        groups.setdefault(t, []).append(i)
    return {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in norm.items()}


def test_odd_rows_match_plain_grouping(spark):
    long = "wort " * 50_000
    texts = [None, "", " ", "a b", "a\t\n b", "a  b", "ab", long, long + "x", long.replace(" ", "\n"), "é b", "a b"]
    texts += ["same start " * 10 + str(i % 3) for i in range(9)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    out = duplicate_groups(spark.createDataFrame(rows, SCHEMA), extra={"sha": F.sha2("_text", 256)})
    assert {r[0]: tuple(r[1:]) for r in out.collect()} == expected(rows)


def test_null_ids_lose_and_empty_tables_stay_empty(spark):
    rows = [(None, "a", "", ""), (4, "a", "", ""), (None, "b", "", "")]
    kept = without_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "keep_id", "_text"]
    assert sorted(map(tuple, kept.select("doc_id", "text").collect()), key=str) == [(4, "a"), (None, "b")]
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert duplicate_groups(spark.createDataFrame(rows, SCHEMA)).where("kept").count() == 2


def test_other_texts_under_a_repeated_id_stay(spark):
    rows = [(1, "a", "", ""), (2, "a", "", ""), (2, "b", "", ""), (3, "b ", "", ""), (3, "c", "", "")]
    kept = without_duplicates(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == [(1, "a"), (2, "b"), (3, "b "), (3, "c")]


def test_documents_match_plain_grouping(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()]
    out = {r[0]: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(spark, tables_dir).collect()}
    assert out == expected(rows)


def test_repeated_rows_leave_one(spark):
    rows = [(1, "a", "x", ""), (1, "a", "y", ""), (1, "b", "", ""), (2, "a", "", ""), (None, "c d", "", ""), (None, "c \n d", "", ""), (None, "c d", "", "")]
    kept = without_duplicates(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "text").collect()
    assert sorted(((i, t[0]) for i, t in kept), key=str) == [(1, "a"), (1, "b"), (None, "c")]
