"""Typing raw JSON property values into table columns.

Properties arrive as JSON objects whose values may be of the wrong kind (text
in an integer column, arrays, objects, nulls).  A value is held as a
``VARIANT`` so its JSON kind is known, and each declared type has one rule:

* integer: a JSON number n becomes floor(n + 0.5) (ties go up, so -2.5 is -2);
  results outside the 32-bit range are null;
* number: any JSON number as a double;
* string: a JSON string as decoded, or a JSON number as its text;
* boolean: JSON true or false only;
* date-time: an ISO-8601 text ``YYYY-MM-DDTHH:MM[:SS[.f]][Z|+HH:MM[[zone]]]``;
  no offset means UTC, a bracketed zone name is ignored and fractions are cut
  to microseconds.

Every other kind gives null.  All rules are Catalyst expressions.

Spark's JSON functions rewrite numbers (12.50 becomes 12.5).  Where the text as
written matters, ``mark_numbers`` turns numbers into marked strings before a text
is parsed, and ``unmark_numbers`` puts them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared (type, format) -> table type name.
TABLE_TYPES = {"integer": "int", "number": "double", "boolean": "boolean", "string": "string"}
DATETIME_FORMAT = "date-time"

#: A private-use character; a string that starts with it holds the text of a number.
MARK = "\ue000"
# What comes before the next number, whole strings included, and the number.
_NEXT_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])')

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

_DATETIME = (r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?:(:\d{2})(\.\d+)?)?"
             r"(Z|[+-]\d{2}:\d{2}(\[[^\]]+\])?)?\z")


def table_type(declared_type: str | None, declared_format: str | None) -> str | None:
    """Table type for a declared property, or None when the property is omitted."""
    if declared_type == "string" and declared_format == DATETIME_FORMAT:
        return "timestamp"
    return TABLE_TYPES.get(declared_type or "")


def mark_numbers(json: Column) -> Column:
    """JSON text with every number as a marked string, which parsing and writing leave as it is."""
    return F.regexp_replace(json, _NEXT_NUMBER, f'$1"{MARK}$2"')


def unmark_numbers(json: Column) -> Column:
    """JSON text with marked strings as the numbers that they were."""
    return F.regexp_replace(json, f'"{MARK}(-?[0-9][0-9.eE+-]*+)"', "$1")


def kind(value: Column) -> Column:
    """JSON kind of a variant value: number, string, boolean, null, array, object; SQL null when absent."""
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
             .when(schema.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"), F.lit("number"))
             .when(schema == "STRING", F.lit("string"))
             .when(schema == "BOOLEAN", F.lit("boolean"))
             .when(schema == "VOID", F.lit("null"))
             .when(schema.startswith("ARRAY"), F.lit("array"))
             .otherwise(F.lit("object")))


def as_integer(value: Column) -> Column:
    n = F.try_variant_get(value, "$", "double")
    rounded = F.floor(n + F.lit(0.5))
    return F.when((kind(value) == "number") & (rounded >= INT_MIN) & (rounded <= INT_MAX),
                  rounded.cast("int"))


def as_long(value: Column) -> Column:
    """As ``as_integer``, with 64 bits: whole numbers are kept as written, others are rounded."""
    n = F.try_variant_get(value, "$", "double")
    whole = F.schema_of_variant(value).rlike("^(BIGINT|INT|SMALLINT|TINYINT)")
    rounded = F.floor(n + F.lit(0.5))
    return F.when(whole, F.try_variant_get(value, "$", "bigint")).when(
        (kind(value) == "number") & (rounded >= -(2.0 ** 63)) & (rounded < 2.0 ** 63), rounded.cast("bigint"))


def as_double(value: Column) -> Column:
    return F.when(kind(value) == "number", F.try_variant_get(value, "$", "double"))


def as_string(value: Column) -> Column:
    """Text of a string or number; of a number as it was written if ``mark_numbers`` came before parsing."""
    k = kind(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(k == "string", F.regexp_replace(text, f"^{MARK}(?=-?[0-9][0-9.eE+-]*+\\z)", ""))
             .when(k == "number", F.to_json(value)))


def as_boolean(value: Column) -> Column:
    return F.when(kind(value) == "boolean", F.try_variant_get(value, "$", "boolean"))


def parse_datetime(text: Column) -> Column:
    """UTC timestamp from ISO-8601 date-time text, null when the text does not match."""
    ok = text.rlike(_DATETIME)
    date = F.regexp_extract(text, _DATETIME, 1)
    hm = F.regexp_extract(text, _DATETIME, 2)
    sec = F.regexp_extract(text, _DATETIME, 3)
    frac = F.regexp_extract(text, _DATETIME, 4)
    zone = F.regexp_extract(text, _DATETIME, 5)
    offset = F.regexp_extract(zone, r"^([+-]\d{2}:\d{2})", 1)
    norm = F.concat(date, F.lit("T"), hm,
                    F.when(sec == "", F.lit(":00")).otherwise(sec),
                    F.when(frac == "", F.lit("")).otherwise(F.substring(frac, 1, 7)),
                    F.when(offset == "", F.lit("+00:00")).otherwise(offset))
    return F.when(ok, norm.try_cast("timestamp"))


def as_timestamp(value: Column) -> Column:
    return F.when(kind(value) == "string", parse_datetime(F.try_variant_get(value, "$", "string")))


def typed(value: Column, table_type_name: str) -> Column:
    """Apply the rule of one table type to a variant value."""
    rule = {"int": as_integer, "long": as_long, "double": as_double, "string": as_string,
            "boolean": as_boolean, "timestamp": as_timestamp}[table_type_name]
    return rule(value)


def parsed_properties(rows: DataFrame, properties_json: str = "properties_json") -> DataFrame:
    """``rows`` with the objects that ``typed_property`` reads, so that a text is parsed once for all its properties."""
    return rows.withColumns({"_values": F.try_parse_json(properties_json),
                             "_texts": F.try_parse_json(mark_numbers(F.col(properties_json)))})


def typed_property(name: str, table_type_name: str) -> Column:
    """One property as a column of its declared type, from rows of ``parsed_properties``."""
    return typed(property_value(F.col("_texts" if table_type_name == "string" else "_values"), name), table_type_name)


def property_value(props: Column, name: str) -> Column:
    """The variant value of one key of a variant object; SQL null when the key is absent."""
    escaped = name.replace("'", "\\'")
    return F.variant_get(props, f"$['{escaped}']", "variant")
