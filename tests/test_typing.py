"""Property typing rules on made-up raw values, including the wrong-kind cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geosift.functions import typing as TY

CASES = [
    ("19", "int", 19), ("8.0", "int", 8), ("6.51", "int", 7), ("0.5", "int", 1), ("-0.5", "int", 0), ("-7.5", "int", -7),
    ("2147483648", "int", None), ('"19"', "int", None), ("false", "int", None), ('{"a": 1}', "int", None),
    ("null", "int", None), ("0.0625", "double", 0.0625), ("-4", "double", -4.0), ("2e-9", "double", 2e-9),
    ('"0.5"', "double", None), ('"Zürich \\u00e9"', "string", "Zürich é"), ("-31", "string", "-31"),
    ('" "', "string", " "), ("[]", "string", None), ("false", "boolean", False), ('"false"', "boolean", None),
    ("0", "boolean", None),
]


@pytest.mark.parametrize("raw,kind,want", CASES)
def test_typing_rules(spark, raw, kind, want):
    df = spark.createDataFrame([("{\"v\": " + raw + "}",)], "p string")
    got = df.select(TY.typed(TY.property_value(F.try_parse_json("p"), "v"), kind).alias("v")).collect()[0].v
    assert got == want


def test_absent_key_is_null(spark):
    df = spark.createDataFrame([('{"w": 1}',), ("null",), (None,)], "p string")
    got = [r.v for r in df.select(TY.typed(TY.property_value(F.try_parse_json("p"), "v"), "int").alias("v")).collect()]
    assert got == [None, None, None]


@pytest.mark.parametrize("raw,want", [("12.50", "12.50"), ("17.0", "17.0"), ("1e3", "1e3"), ("-0.10E+2", "-0.10E+2"), ("-31", "-31"),
                                      ('"12.50"', "12.50"), ('" 1.0, \\"2.0"', ' 1.0, "2.0'), ("[1.0]", None), ("true", None), ("1.", None)])
def test_number_text_stays_as_written(spark, raw, want):
    df = spark.createDataFrame([(f'{{"t": "4.0\\\\", "v" : {raw} , "w": 5.0}}',)], "p string")
    assert TY.parsed_properties(df, "p").select(TY.typed_property("v", "string")).collect()[0][0] == want
    marked = TY.mark_numbers(F.col("p"))
    assert df.select(TY.unmark_numbers(marked) == F.col("p")).collect()[0][0]


DATES = [
    ("2031-03-09T23:05:59Z", dt.datetime(2031, 3, 9, 23, 5, 59)),
    ("2031-03-09T23:05:59.98765432Z", dt.datetime(2031, 3, 9, 23, 5, 59, 987654)),
    ("2031-03-09T23:05+05:30", dt.datetime(2031, 3, 9, 17, 35)),
    ("2031-03-09T23:05-03:00[America/Bahia]", dt.datetime(2031, 3, 10, 2, 5)),
    ("2031-03-09T23:05", dt.datetime(2031, 3, 9, 23, 5)),
    ("2031-03-09T23:05.5Z", None), ("2031-03-09T23:05Z\n", None), ("2031-03-09 23:05", None), ("2031-13-09T23:05", None),
    ("", None),
]


@pytest.mark.parametrize("text,want", DATES)
def test_datetime_rule(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(TY.parse_datetime(F.col("t")).alias("v")).collect()[0].v
    assert got == want
