"""Change export on change records built in the test."""

import datetime as dt
import json

from shredline.operators import cdc
from shredline.spec import MappingSpec

SPEC = MappingSpec.from_dict({"tables": [
    {"name": "Accounts", "document_type": "D", "write_order": 1, "key_columns": ["customer_id", "account_id"],
     "fields": [{"name": "account_id", "path": "a"}, {"name": "customer_id", "path": "c"},
                {"name": "balance", "path": "b", "type": "DOUBLE"}, {"name": "n", "path": "n", "type": "BIGINT"}]},
]})
SCHEMA = ("record_id bigint, table_name string, mod_type string, commit_ts timestamp, "
          "mods array<struct<keys_json:string,new_values_json:string>>")
T0 = dt.datetime(2026, 3, 1)
KEYS = json.dumps({"customer_id": "C1", "account_id": "A1"})


def _rec(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_cut_off_and_skip_variants(spark):
    good = (KEYS, '{"balance": 1}')
    recs = _rec(spark, [
        (1, "Accounts", "UPDATE", T0, [good, (KEYS, "  "), good]),
        (2, "Accounts", "UPDATE", T0, [(KEYS, '{"state": 1}'), (KEYS, '{"State": 1}'), (KEYS, "{}")]),
        (3, "Accounts", "UPDATE", T0, [(KEYS, "{bad"), good]),
        (3, "Accounts", "UPDATE", T0, [(KEYS, "{bad"), good]),
    ])
    status = {r.record_id: r.kept_mods for r in cdc.with_mod_status(cdc.distinct_records(recs)).collect()}
    assert status == {1: 1, 2: 1, 3: 0}
    skip = sorted((r.record_id, r.mod_index) for r in cdc.kept_mods(cdc.distinct_records(recs), cut_off=False).collect())
    assert skip == [(1, 0), (1, 2), (2, 0), (2, 2), (3, 1)]
    rejects = sorted((r.record_id, r.mod_index, r.reason) for r in cdc.reject_mods(recs, SPEC).collect())
    assert rejects == [(3, 0, "malformed")]


def test_keys_win_and_values_typed(spark):
    recs = _rec(spark, [(1, "ACCOUNTS", "UPDATE", T0,
                         [(KEYS, json.dumps({"customer_id": "other", "balance": "283.6", "n": 20.0, "x": 1}))])])
    mods = cdc.export_mods(recs)
    merged = mods.first().merged
    assert merged["customer_id"] == "C1" and merged["balance"] == "283.6" and merged["x"] == "1"
    row = cdc.table_log(mods, SPEC.table("Accounts")).first()
    assert (row.customer_id, row.account_id, row.balance, row.n) == ("C1", "A1", 283.6, 20)


def test_system_tables_filtered(spark):
    recs = _rec(spark, [(1, "change_stream_x", "INSERT", T0, []), (2, "CHANGE_STREAM_x", "INSERT", T0, []),
                        (3, "Spanner_Sys", "INSERT", T0, []), (4, "changeXstream_y", "INSERT", T0, [])])
    assert sorted(r.record_id for r in cdc.filter_system_tables(recs).collect()) == [2, 4]


def test_replay_rebuilds_table(spark):
    t = SPEC.table("Accounts")
    log = spark.createDataFrame([
        ("A1", "C1", 1.0, None, T0, "INSERT", 1, 0),
        ("A1", "C1", None, 5, T0 + dt.timedelta(1), "UPDATE", 2, 0),
        ("A2", "C1", 2.0, None, T0, "INSERT", 3, 0),
        ("A2", "C1", None, None, T0 + dt.timedelta(2), "DELETE", 4, 0),
        ("A3", "C1", 3.0, None, T0, "INSERT", 5, 0),
        ("A3", "C1", None, None, T0 + dt.timedelta(1), "DELETE", 6, 0),
        ("A3", "C1", None, 7, T0 + dt.timedelta(2), "UPDATE", 7, 0),
    ], "account_id string, customer_id string, balance double, n bigint, record_timestamp timestamp, "
       "mod_type string, record_id bigint, mod_index int")
    got = {r.account_id: (r.balance, r.n) for r in cdc.replay_log(log, t).collect()}
    assert got == {"A1": (1.0, 5), "A3": (None, 7)}
