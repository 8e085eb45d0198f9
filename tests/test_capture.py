"""Changes captured from a run, exported to logs and replayed; reports over ingested tables."""

from shredline.operators import cdc
from shredline.operators import tables as T
from shredline.plans import capture, reports
from shredline.plans.ingest import IngestResult, numbered_changes
from shredline.session import new_run_dir
from shredline.spec import MappingSpec

SPEC = MappingSpec.from_dict({"tables": [
    {"name": "Owners", "document_type": "D", "write_order": 1, "key_columns": ["owner_id"],
     "fields": [{"name": "owner_id", "path": "o"}, {"name": "name", "path": "n"}]},
    {"name": "Items", "document_type": "D", "write_order": 2, "key_columns": ["owner_id", "day"],
     "fields": [{"name": "owner_id", "path": "o"}, {"name": "day", "path": "d", "type": "DATE"}, {"name": "size", "path": "s", "type": "DOUBLE"}]},
]})


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_captured_changes_replay_to_the_same_tables(spark):
    owner, item = SPEC.table("Owners"), SPEC.table("Items")
    owners = "owner_id string, name string"
    before = _frame(spark, [("a", "A"), ("b", "B"), ("c", "C")], owners)
    batch = _frame(spark, [("a", "A"), ("b", "Bo"), ("d", "D")], owners)
    items = _frame(spark, [("a", 1.5), ("b", 2e9)], "owner_id string, size double").selectExpr("owner_id", "date'2026-01-02' day", "size")
    result = IngestResult(3, {}, batch, batch, batch, stored={"Owners": T.cells(before, owner), "Items": T.cells(items.limit(0), item)},
                          written={"Owners": T.cells(batch, owner, 3), "Items": T.cells(items, item, 3)})
    erased = T.change_records(T.diff_rows(before, before.where("owner_id <> 'c'"), owner), owner, "2026-01-03")
    records = numbered_changes(capture.captured(result, SPEC).union(erased), 3)
    ids = [r.record_id for r in records.collect()]
    assert sorted(ids) == [(3 << 40) + i for i in range(5)]
    logs = capture.export(records, SPEC, new_run_dir(spark, "capture-test"))
    rows = {(r.log_name, r.mod_type, r.owner_id, r.name, str(r.day), r.size) for r in capture.all_logs(logs, list(SPEC.tables)).collect()}
    assert rows == {
        ("owners_changes", "UPDATE", "b", "Bo", "None", None), ("owners_changes", "DELETE", "c", None, "None", None),
        ("owners_changes", "INSERT", "d", "D", "None", None),
        ("items_changes", "INSERT", "a", None, "2026-01-02", 1.5), ("items_changes", "INSERT", "b", None, "2026-01-02", 2e9)}
    replayed = cdc.replay_log(logs["items_changes"], SPEC.table("Items"))
    assert T.diff_rows(items, replayed, SPEC.table("Items")).count() == 0


def test_overview_counts_each_row_once(spark):
    tables = {
        "Customers": _frame(spark, [("1", "A", "B"), ("2", "C", None)], "customer_id string, first_name string, last_name string"),
        "Accounts": _frame(spark, [("1", 2.0), ("1", None), ("9", 5.0)], "customer_id string, balance double"),
        "Billing": _frame(spark, [("1", 1.0), ("1", 1.0), ("1", 3.0)], "customer_id string, total_amount double"),
        "Devices": _frame(spark, [("1",), ("1",)], "customer_id string"),
        "Tickets": _frame(spark, [("2",)], "customer_id string"),
    }
    assert sorted(tuple(r) for r in reports.overview(tables).collect()) == [("1", "A", "B", 2, 2.0, 5.0, 2, 0), ("2", "C", None, 0, None, None, 0, 1)]


def test_usage_shares(spark):
    usage = _frame(spark, [("c", "a", "p", 1, 5.0, 10, None)],
                   "customer_id string, account_id string, plan_id string, period int, data_used_gb double, call_minutes_spent bigint, sms_sent bigint")
    plans = _frame(spark, [("c", "a", "p", 4, 0, 7)],
                   "customer_id string, account_id string, plan_id string, data_limit_gb bigint, call_minutes bigint, sms_limit bigint")
    assert [tuple(r)[4:] for r in reports.usage_shares(usage, plans).collect()] == [(1.25, None, None)]
