"""What a predicate sends to a search service, and metadata rules."""

import datetime as dt
import json

from geosift.operators import filters as P
from geosift.sources import metadata


def test_null_safe_equality_is_sent_as_is_null_or_equality():
    assert P.EqNullSafe("name", None).cql2({}, trusted=True) == {"op": "isNull", "args": [{"property": "name"}]}
    assert P.EqNullSafe("name", None).cql2({}) is None
    assert P.EqNullSafe("name", "x").cql2({}) == {"op": "=", "args": [{"property": "name"}, "x"]}


def test_subtrees_are_sent_only_when_whole():
    untranslatable = P.Not(P.Eq("a", 1))
    assert P.Or(P.Eq("b", 2), untranslatable).cql2({}) is None
    both = P.And(P.Eq("b", 2), untranslatable).cql2({})
    assert both == {"op": "=", "args": [{"property": "b"}, 2]}


def test_timestamp_literals_are_typed_utc():
    t = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    sent = P.Lt("seen", t).cql2({})
    assert sent["args"][1] == {"timestamp": "2025-03-01T10:00:00.000000Z"}


def test_like_wildcards_are_escaped():
    assert P.Contains("c", "a_b%c\\").cql2({})["args"][1] == "%a\\_b\\%c\\\\%"
    assert P.EndsWith("c", "_").cql2({})["args"][1] == "%\\_"


def test_integer_comparisons_are_widened_to_raw_values():
    assert P.Eq("level", 3).cql2({"level": "int"}) == {
        "op": "and", "args": [{"op": ">=", "args": [{"property": "level"}, 2.5]},
                              {"op": "<", "args": [{"property": "level"}, 3.5]}]}
    assert P.Gt("level", 3).cql2({"level": "int"}) == {"op": ">=", "args": [{"property": "level"}, 3.5]}
    assert P.Le("level", 3).cql2({"level": "int"}) == {"op": "<", "args": [{"property": "level"}, 3.5]}


def test_geometry_named_property_rejects_collection(spark):
    # made-up metadata document for the test
    doc = json.dumps({"name": "d", "fields": {"c": {"geometry": {"type": "string"}, "b": {"type": "integer"},
                                                    "a": {"type": "array"}},
                                              "k": {"z": {"type": "string", "format": "date-time"}}},
                      "geometry_types": {"c": "Polygon", "k": "none"}})
    docs = spark.createDataFrame([("d", "p", doc)], "dataset_id string, project_id string, doc string")
    rows = {(r.collection_id, r.position): (r.column_name, r.data_type)
            for r in metadata.dataset_schema(docs).collect()}
    assert rows == {("c", 1): (None, "rejected"), ("k", 1): ("z", "timestamp")}
    caps = {r.requested: (r.cap, r.effective) for r in metadata.page_size_caps(docs, [100, 3000, None]).collect()}
    assert caps == {100: (2000, 100), 3000: (2000, 2000), None: (2000, 2000)}
