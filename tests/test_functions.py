"""Path lookups and value rules on small documents built in the test."""

import json

from pyspark.sql import functions as F

from shredline.functions import values as X
from shredline.functions import variant as V


def _docs(spark, *objs):
    rows = [(i, json.dumps(o) if not isinstance(o, str) else o) for i, o in enumerate(objs)]
    return spark.createDataFrame(rows, "seq bigint, s string").withColumn("doc", F.parse_json("s"))


def _resolve(spark, doc, path, rule, context=None):
    d = _docs(spark, doc)
    if context:
        d = V.resolve_paths(d, [("_ctx", context, V.ROOT_FALLBACK, None)])
    d = V.resolve_paths(d, [("v", path, rule, "_ctx" if context else None)])
    return d.select(V.as_text(F.col("v")).alias("t")).first()["t"]


def test_first_element_takes_first_of_list(spark):
    assert _resolve(spark, {"a": [{"b": 1}, {"b": 2}]}, "a.b", V.FIRST_ELEMENT) == "1"
    assert _resolve(spark, {"a": []}, "a.b", V.FIRST_ELEMENT) is None
    assert _resolve(spark, {"a": "x"}, "a.b", V.FIRST_ELEMENT) is None


def test_root_fallback_lists_and_digits(spark):
    doc = {"a": [{"b": 1}, {"b": 2}]}
    assert _resolve(spark, doc, "a.b", V.ROOT_FALLBACK) is None
    assert _resolve(spark, doc, "a.1.b", V.ROOT_FALLBACK) == "2"


def test_root_fallback_absent_versus_null(spark):
    assert _resolve(spark, {"a": {}, "b": 5}, "b", V.ROOT_FALLBACK, context="a") == "5"
    assert _resolve(spark, {"a": {"b": None}, "b": 5}, "b", V.ROOT_FALLBACK, context="a") is None
    assert _resolve(spark, {"a": {"x": 1}, "k": {"z": 3}}, "$.k.z", V.ROOT_FALLBACK, context="a") == "3"


def test_normalize_id(spark):
    d = _docs(spark, {"i": " A "}, {"i": 7}, {"i": 1.5}, {"i": ""}, {"i": 7.0}, {"i": True}, {"i": [1]}, {"i": None})
    out = [r["n"] for r in d.orderBy("seq").select(X.normalize_id(V.child(F.col("doc"), "i")).alias("n")).collect()]
    assert out == ["A", "7", None, None, None, "true", None, None]


def test_long_integers_are_ids(spark):
    d = _docs(spark, '{"i": 12345678901234567890}', '{"i": 10000000000000000000000}', '{"i": 2E1}')
    v = V.child(F.col("doc"), "i")
    rows = d.orderBy("seq").select(X.normalize_id(v)).collect()
    assert [r[0] for r in rows] == ["12345678901234567890", "10000000000000000000000", None]


def test_normalize_value(spark):
    d = _docs(spark, {"v": "\t x y  \n"}, {"v": 20.5}, {"v": False}, {"v": {"k": [1, 2]}}, {"v": None}, {})
    out = [r["n"] for r in d.orderBy("seq").select(X.normalize_value(V.child(F.col("doc"), "v")).alias("n")).collect()]
    assert out[0] == "x y"
    assert float(out[1]) == 20.5
    assert out[2] == "false"
    assert json.loads(out[3]) == {"k": [1, 2]}
    assert out[4] is None and out[5] is None


def test_required_default(spark):
    d = spark.createDataFrame([(None,), ("v",)], "x string")
    assert [r[0] for r in d.select(X.required_default(F.col("x"), "x")).collect()] == ["x", "v"]
    assert [r[0] for r in d.select(X.required_default(F.col("x"), 0)).collect()] == ["", "v"]


def test_event_time_status(spark):
    texts = ["2026-01-01T10:00:00Z", "2026-01-01T12:00:00.5+02:00", "2026-01-01T10:00:00",
             "20260617T103000Z", "2026-02-30T10:00:00Z", "yesterday", None]
    d = spark.createDataFrame([(t,) for t in texts], "t string")
    out = d.select(X.event_time_status(F.col("t")).alias("s"), X.parse_instant(F.col("t")).alias("ts")).collect()
    assert [r["s"] for r in out] == ["ok", "ok", "no_zone", "invalid", "invalid", "invalid", "invalid"]
    assert out[0]["ts"] == out[1]["ts"].replace(microsecond=0)


def test_surrogate_ids_are_stable_and_distinct(spark):
    d = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "seq bigint, pos int")
    expr = X.surrogate_id(F.lit("T"), F.lit("c_id"), F.col("seq"), F.col("pos"))
    a = [r[0] for r in d.select(expr).collect()]
    b = [r[0] for r in d.select(expr).collect()]
    assert a == b and len(set(a)) == 3
    assert all(len(x) == 16 and all(ch in "0123456789abcdef" for ch in x) for x in a)


def test_strip_matches_python(spark):
    samples = ["  a b ", " x　", "\x1cq\x1f", "plain", "", "\t\n"]
    d = spark.createDataFrame([(s,) for s in samples], "s string")
    assert [r[0] for r in d.select(X.strip(F.col("s"))).collect()] == [s.strip() for s in samples]
