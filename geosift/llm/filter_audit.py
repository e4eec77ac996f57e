"""How text filters interact: what each removes, depending on the order in which they run.

Filters give every document a mask of the conditions it fails.  Documents with equal
masks meet the same fate under every order, so a part of the corpus shrinks to at most
one cell per mask.  Each cell folds over the array of all orders and gives one weighted
struct per order and step, and the cells of a part are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosift.llm.common import SPACES, table

#: What is counted for each order and step, in documents.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions that a text alone decides: few words, repeated words, capitals, symbols."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                  text_col: str = "text", copies: str = "E") -> DataFrame:
    """Documents counted by part, ``mask`` (the letters of all conditions they fail) and label.

    A document fails ``copies`` if a document with a smaller id has the same text.  Equal texts are counted before
    they are compared, so a text that many documents share stays a few rows.  A null part or text counts as
    empty; a null id is neither smaller nor larger than another, and has no labels.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    mask = F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in text_failures(F.col("_text")).items()])
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        text.alias("_text"))
            .select("id", "part", F.sha2("_text", 256).alias("hash"), mask.alias("mask"))
            .join(marks, "id", "left").na.fill(False, ["good", "toxic"]))
    kind = ["hash", "part", "mask", "good", "toxic"]
    alike = rows.groupBy("id", *kind).count().groupBy(*kind).agg(
        F.sum("count").alias("docs"), F.min("id").alias("first"), F.min_by("count", "id").alias("firsts"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("count"))), F.lit(0)).alias("nameless"))
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("hash"))
    single = F.col("nameless") + F.when(is_first, F.col("firsts")).otherwise(0)
    split = alike.withColumn("single", single).select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("single").alias("docs")),
        F.struct(F.concat("mask", F.lit(copies)).alias("mask"), (F.col("docs") - F.col("single")).alias("docs")))).alias("c"))
    return split.groupBy("part", "c.mask").agg(
        F.sum("c.docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("c.docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("c.docs")).otherwise(0)).alias("toxic"))


def audit(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, with ``COUNTS`` and the filter's ``shapley`` sum.

    ``cells`` are those of ``failure_cells``.  ``removed`` are the documents that this step takes out, ``redundant``
    those that fail its filter but were gone before, ``unique_fails`` those that no other filter would catch.
    ``shapley`` adds up what the filter removes in all orders.  Steps that remove nothing are there, with zeros.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = F.sequence(F.lit(1), F.lit(len(filters)))

    def weighted(order: Column, step: Column) -> Column:
        letter = F.substr(order, step, F.lit(1))
        fails = F.contains(F.col("mask"), letter)
        gone = F.aggregate(F.slice(steps, F.lit(1), step - 1), F.lit(False),
                           lambda out, i: out | F.contains(F.col("mask"), F.substr(order, i, F.lit(1))))
        removed = fails & ~gone
        when = {"kept": (~fails & ~gone, "docs"), "removed": (removed, "docs"), "redundant": (fails & gone, "docs"),
                "unique_fails": (F.col("mask") == letter, "docs"), "good_lost": (removed, "good"),
                "toxic_lost": (removed, "toxic")}
        return F.struct(order.alias("filter_order"), step.cast("int").alias("step"), *[
            F.when(true, F.col(weight)).otherwise(F.lit(0)).cast("long").alias(name) for name, (true, weight) in when.items()])

    folded = cells.select("part", F.flatten(F.transform(
        orders, lambda order: F.transform(steps, lambda step: weighted(order, step)))).alias("fate"))
    added = F.aggregate(F.slice("fates", 2, F.greatest(F.size("fates") - 1, F.lit(0))), F.col("fates")[0], lambda total, more: F.zip_with(
        total, more, lambda a, b: F.struct(a.filter_order.alias("filter_order"), a.step.alias("step"), *[
            (a[name] + b[name]).alias(name) for name in COUNTS])))
    of_filter = Window.partitionBy("part", F.substr("filter_order", "step", F.lit(1)))
    return (folded.groupBy("part").agg(F.collect_list("fate").alias("fates")).select("part", F.inline(added))
            .withColumn("shapley", F.sum("removed").over(of_filter)))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in all 120 orders."""
    return audit(failure_cells(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")))


#: The same report stated plainly: every document is followed through every order.
FILTER_INTERACTIONS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT *, list_filter(string_split_regex(text, '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words,
           min(doc_id) OVER (PARTITION BY text) AS first_id FROM docs
), failures AS (
    SELECT part, doc_id, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' END,
        CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > first_id THEN 'E' END) AS mask FROM words
), marked AS (
    SELECT part, mask, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM failures LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(mask, filter_order[step]) AS fails,
           regexp_matches(mask, '[' || filter_order[1:step - 1] || '-]') AS gone
    FROM marked, orders, (SELECT unnest(range(1, 6)) AS step)
), counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
           count(*) FILTER (NOT fails AND NOT gone) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (mask = letter) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""
