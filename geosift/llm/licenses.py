"""Licence notices in documents, found by their likeness to known ones.

Two texts are compared by the Dice coefficient of their word pairs.  Texts whose
numbers of pairs differ too much cannot be alike enough, so a passage is compared
only with the notices whose size allows it.  A passage that is like a notice has
most of its pairs, so it has one of any few of them: only texts that hold such a
telling pair are looked at more closely.  Everything is built-in Spark.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm.common import table

#: Usual notices of common licences, by SPDX identifier (the last is no licence).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
]


def plain(text: Column) -> Column:
    """A text's words in lower case, runs of letters and digits, with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def words(text: Column) -> Column:
    """The words of a text."""
    return F.split(plain(text), " ")


def pairs(words: Column) -> Column:
    """The different pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def telling_pairs(notices: list[tuple[str, str]], share: float) -> dict[str, list[tuple[int, int]]]:
    """Pairs of which every passage that has at least ``share`` of a notice's pairs has one.

    Each comes with its places: the number of words before it in a notice, and the notice's number of words.
    Of a notice the longest pairs are taken, which are rare elsewhere.
    """
    found: dict[str, list[tuple[int, int]]] = {}
    for _, notice in notices:
        parts = re.findall(r"[^\W_]+", notice.lower())
        first = {pair: i for i, pair in reversed(list(enumerate(map(" ".join, zip(parts, parts[1:])))))}
        for pair in sorted(first, key=lambda p: (-len(p), p))[:len(first) - math.ceil(len(first) * share - 1e-9) + 1]:
            found.setdefault(pair, []).append((first[pair], len(parts)))
    return found


def windows(text: Column, telling: dict[str, list[tuple[int, int]]]) -> Column:
    """The runs of words, each as long as a notice, that have a telling pair where the notice has it."""
    # A place and a length make one number, so that equal ones are found by hash.
    places = F.create_map(*[c for pair, notices in telling.items() for c in (
        F.lit(pair), F.array(*[F.lit(before << 20 | length).cast("long") for before, length in notices]))])

    def of(found: Column) -> Column:
        pair = lambda i: F.concat_ws(" ", F.get(found, i), F.get(found, i + 1))
        at = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: pair(i).isin(list(telling)))
        runs = F.flatten(F.transform(at, lambda i: F.transform(places[pair(i)], lambda p: F.shiftleft(F.greatest(
            i - F.shiftright(p, 20), F.lit(0)), 20) + p.bitwiseAND((1 << 20) - 1))))
        return F.array_distinct(F.transform(F.array_distinct(runs), lambda r: F.array_join(F.slice(
            found, F.shiftright(r, 20).cast("int") + 1, r.bitwiseAND((1 << 20) - 1).cast("int")), " ")))

    return F.get(F.transform(F.array(words(text)), of), 0)


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_dice: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, dice, passage) for each document and licence of which it has a notice, with the best passage.

    Passages are the lines of a text, its paragraphs (between empty lines) and, for notices with other words around
    them, runs of as many words as the notice has, laid so that a telling pair of words falls into its place; such a
    run is given in lower case without punctuation.  Of equally good passages the first in alphabetical order is given.
    Null and empty texts have no notices; rows with the same id, or none, are reported together.
    """
    spark = docs.sparkSession
    # A passage of s pairs reaches the threshold against a notice of n only if n*t/(2-t) <= s <= n*(2-t)/t.
    low, high = min_dice / (2 - min_dice), (2 - min_dice) / min_dice
    known = spark.createDataFrame(notices, "license string, notice string").withColumn(
        "words", words(F.col("notice"))).withColumn("known", pairs(F.col("words")))
    by_size = known.select("license", "known", F.size("words").alias("length"), F.explode(F.sequence(
        F.ceil(F.size("known") * low - 1e-9).cast("int"), F.floor(F.size("known") * high + 1e-9).cast("int"))).alias("size"))
    by_size = by_size.groupBy("size").agg(F.collect_list(F.struct("license", "known", "length")).alias("notices"))

    # It then shares n*t/(2-t) pairs or more with the notice.
    telling = telling_pairs(notices, low)
    may_match = lambda text: plain(text).rlike(rf"(?<![^ ])(?:{'|'.join(sorted(telling))})(?![^ ])")
    text = F.col(text_col)
    lines = F.filter(F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"))), may_match)
    marked = lambda passages, run: F.transform(passages, lambda p: F.struct(p.alias("passage"), F.lit(run).alias("run")))
    passages = docs.where(may_match(text)).select(F.col(id_col).alias("id"), F.inline(F.concat(
        marked(lines, False), marked(windows(text, telling), True))))
    sized = passages.withColumn("words", words(F.col("passage"))).withColumn("pairs", pairs(F.col("words"))).withColumn(
        "size", F.size("pairs"))
    # A run is compared only with notices of its length: a shorter one would be a notice cut off.
    compared = sized.join(F.broadcast(by_size), "size").select("id", "passage", F.explode(F.transform(F.filter(
        "notices", lambda n: ~F.col("run") | (n["length"] == F.size("words"))), lambda n: F.struct(n["license"].alias("license"), (
            2 * F.size(F.array_intersect("pairs", n["known"])) / (F.col("size") + F.size(n["known"]))).alias("dice")))).alias("n"))
    return compared.where(F.col("n.dice") >= min_dice).groupBy("id", "n.license").agg(
        F.min(F.struct((-F.col("n.dice")).alias("below"), "passage")).alias("best")).select(
        F.col("id").alias(id_col), "license", (-F.col("best.below")).alias("dice"), "best.passage")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return license_notices(table(spark, tables_dir, "documents"))
