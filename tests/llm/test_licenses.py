import re

from geosift.llm.licenses import NOTICES, license_notices, licensed_documents


NOTICE_WORDS = {notice: len(re.findall(r"[^\W_]+", notice)) for _, notice in NOTICES}


def plain_pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def plain_notices(rows, min_dice=0.8):
    """Every passage against every notice: lines, paragraphs and all runs of as many words as the notice has."""
    out = {}
    for i, text in rows:
        parts = re.findall(r"[^\W_]+", (text or "").lower())
        runs = {n: {" ".join(parts[j:j + n]) for j in range(len(parts) - n + 1)} for n in NOTICE_WORDS.values()}
        for name, notice in NOTICES:
            b = plain_pairs(notice)
            for passage in runs[NOTICE_WORDS[notice]].union((text or "").split("\n"), re.split(r"\n\s*\n", text or "")):
                a = plain_pairs(passage)
                dice = 2 * len(a & b) / (len(a) + len(b)) if a else 0
                if dice >= min_dice:
                    out[i, name] = max(out.get((i, name), 0), dice)
    return out


def test_odd_texts_match_plain_comparison(spark):
    apache, mit = NOTICES[1][1], NOTICES[4][1]
    texts = [None, "", "\n\n", "licensed", "ALL RIGHTS   RESERVED!", apache.replace(" ", "\n"), "a b\n\n" + mit[:200] + "\n" + mit[200:],
             "x\nReleased under the MIT License.\ny\nAll rights reserved.", "All rights are not reserved.", "word " * 90_000,
             "Released under the MIT License.\n" * 3000, "Licensed under CC BY-NC-SA 4.0"]
    docs = spark.createDataFrame([(i, t, "c", 1) for i, t in enumerate(texts)], "doc_id long, text string, license string, size int")
    out = {(r.doc_id, r.license): r.dice for r in license_notices(docs).collect()}
    assert out == plain_notices(enumerate(texts)) and (5, "Apache-2.0") in out and (6, "MIT") in out
    assert license_notices(docs.limit(0)).count() == 0


def test_notices_inside_other_text(spark):
    # Made-up texts around usual notices.
    gpl = next(n for name, n in NOTICES if name == "GPL-3.0" and len(n) > 100).split()
    header = "/*\n * Tool 1.\n *\n" + "".join(f" * {' '.join(gpl[i:i + 9])}\n" for i in range(0, len(gpl), 9)) + " *\n * See file.\n */\nint x;"
    texts = ["Copyright 2024 Example Inc. All rights reserved.", "Licensed under the MIT License. See LICENSE for details.", header,
             "All our rights were reserved under the license of the city."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {(r.doc_id, r.license): r.dice for r in license_notices(docs).collect()}
    assert out == {(0, "all-rights-reserved"): 1, (1, "MIT"): 1, (2, "GPL-3.0"): 1}


def test_documents_match_plain_comparison(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()]
    out = licensed_documents(spark, tables_dir).collect()
    assert out and {(r.doc_id, r.license): r.dice for r in out} == plain_notices(rows)
