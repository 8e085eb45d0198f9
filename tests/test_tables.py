"""Merges, references, ordering and cascade deletes on small tables built in the test."""

import datetime as dt

from pyspark.sql import functions as F

from shredline.operators import tables as T
from shredline.spec import MappingSpec

SPEC = MappingSpec.from_dict({"tables": [
    {"name": "P", "document_type": "D", "write_order": 1, "key_columns": ["k"],
     "fields": [{"name": "k", "path": "k", "key": True}, {"name": "a", "path": "a"}, {"name": "b", "path": "b"}]},
    {"name": "C", "document_type": "D", "write_order": 2, "parent_table": "P", "key_columns": ["k", "c"],
     "fields": [{"name": "k", "path": "k", "key": True}, {"name": "c", "path": "c", "key": True},
                {"name": "r", "path": "r", "references": "P.a"}]},
]})


def _ts(h):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)


def test_partial_upsert_never_overwrites_with_null(spark):
    t = SPEC.table("P")
    stored = spark.createDataFrame([("x", "s", "t"), ("y", "u", "v")], "k string, a string, b string")
    batch = spark.createDataFrame(
        [("x", "1", "2", _ts(1), 1, 0), ("x", None, "3", _ts(2), 2, 0), ("z", None, "9", _ts(1), 3, 0)],
        "k string, a string, b string, event_ts timestamp, seq bigint, pos int")
    out = {r.k: (r.a, r.b) for r in T.merge_upsert(stored, batch, t).collect()}
    assert out == {"x": ("1", "3"), "y": ("u", "v"), "z": (None, "9")}
    same = {r.k: (r.a, r.b) for r in T.merge_upsert(stored, batch.limit(0), t).collect()}
    assert same == {"x": ("s", "t"), "y": ("u", "v")}


def test_collapse_orders_by_event_time_then_seq(spark):
    t = SPEC.table("P")
    rows = spark.createDataFrame(
        [("x", "late", None, _ts(5), 1, 0), ("x", "early", "b", _ts(1), 2, 0), ("x", "tie", None, _ts(5), 3, 0)],
        "k string, a string, b string, event_ts timestamp, seq bigint, pos int")
    r = T.collapse_versions(rows, t, count_as="n").first()
    assert (r.a, r.b, r.n) == ("tie", "b", 3)


def test_newer_only_store_is_independent_of_batching(spark):
    t = SPEC.table("P")
    rows = [("x", "A", None, _ts(5), 1, 0), ("x", None, "Z", _ts(2), 2, 0), ("x", None, "Y", _ts(3), 3, 0)]
    schema = "k string, a string, b string, event_ts timestamp, seq bigint, pos int"
    empty = spark.createDataFrame([], T.newer_store_schema(t))
    one = T.merge_upsert_newer(empty, spark.createDataFrame(rows, schema), t).first()
    cur = empty
    for r in rows:
        cur = T.merge_upsert_newer(cur, spark.createDataFrame([r], schema), t)
    two = cur.first()
    assert (one.a, one.b, one.last_event_ts) == (two.a, two.b, two.last_event_ts) == ("A", "Y", _ts(5))


def test_references_reject_orphans_and_exempt_nulls(spark):
    parents = {"P": spark.createDataFrame([("x", "pa", None)], "k string, a string, b string")}
    child = spark.createDataFrame([("x", "1", None, 1, 0), ("y", "2", None, 2, 0), ("x", "3", "zz", 3, 0)],
                                  "k string, c string, r string, seq bigint, pos int")
    valid, orphans = T.check_references(child, SPEC, SPEC.table("C"), parents)
    assert sorted(r.seq for r in valid.collect()) == [1]
    assert sorted(r.seq for r in orphans.collect()) == [2, 3]


def test_cascade_delete_removes_children(spark):
    tables = {
        "P": spark.createDataFrame([("x", "a1", None), ("y", "a2", None)], "k string, a string, b string"),
        "C": spark.createDataFrame([("x", "1", None), ("x", "2", None), ("y", "3", None)], "k string, c string, r string"),
    }
    deletes = spark.createDataFrame([("x",), ("x",), ("nobody",)], "k string")
    remaining, deleted, rejected = T.cascade_delete(tables, SPEC, "P", deletes, "k")
    assert remaining["P"].count() == 1 and deleted["P"].count() == 1
    assert remaining["C"].count() == 1 and deleted["C"].count() == 2
    assert rejected.count() == 0


def test_rejected_deletes_keep_what_their_rows_refer_to(spark):
    tables = {
        "P": spark.createDataFrame([(k, "at-" + k, None) for k in "suvwxyz"], "k string, a string, b string"),
        # s stays and needs x; so x stays, and with it y, and with y z. u and v only need each other.
        "C": spark.createDataFrame([("s", "1", "at-x"), ("x", "1", "at-y"), ("y", "1", "at-z"), ("u", "1", "at-v"), ("v", "1", "at-u"),
                                    ("w", "1", "at-w"), ("w", "2", "at-x")], "k string, c string, r string"),
    }
    deletes = spark.createDataFrame([(k,) for k in "uvwxyz"] + [(None,)], "k string")
    remaining, deleted, rejected = T.cascade_delete(tables, SPEC, "P", deletes, "k")
    assert {tuple(r) for r in rejected.collect()} == {(k, "referenced by C.r") for k in "xyz"}
    assert {r.k for r in deleted["P"].collect()} == {r.k for r in deleted["C"].collect()} == set("uvw")
    held = {r.a for r in remaining["P"].collect()}
    assert all(r.r in held for r in remaining["C"].collect())


def test_order_mutations_blocked_rank_equals_window(spark):
    rows = []
    for seq in range(60):
        for table in ("C", "P"):
            rows.append((table, seq, 0, None if seq % 7 == 0 else _ts(seq % 13 * 30), "hot" if seq % 3 else "cold"))
    df = spark.createDataFrame(rows, "table_name string, seq bigint, pos int, event_ts timestamp, customer_id string")
    got = {(r.table_name, r.seq): r.write_rank for r in T.order_mutations(df, SPEC, time_block_seconds=3600).collect()}
    order = {"P": 1, "C": 2}
    for cust in ("hot", "cold"):
        mine = sorted([r for r in rows if r[4] == cust],
                      key=lambda r: (order[r[0]], r[3] is not None, r[3] or dt.datetime.min, r[1], r[2]))
        assert [got[(r[0], r[1])] for r in mine] == list(range(1, len(mine) + 1))


def test_diff_rows(spark):
    t = SPEC.table("P")
    before = spark.createDataFrame([("x", "1", None), ("y", "2", "b"), ("w", "9", None)], "k string, a string, b string")
    after = spark.createDataFrame([("x", "1", None), ("y", "2", "c"), ("z", "3", None)], "k string, a string, b string")
    got = {r.k: r.mod_type for r in T.diff_rows(before, after, t).collect()}
    assert got == {"y": "UPDATE", "w": "DELETE", "z": "INSERT"}
    assert T.diff_rows(before, after, t).where(F.col("mod_type") == "DELETE").first().a is None
