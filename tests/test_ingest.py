"""Batch ingestion end to end on messages built in the test (made-up customers)."""

import json
import tempfile

from pyspark.sql import functions as F

from shredline.operators import tables as T
from shredline.plans.ingest import Served, ingest_batch
from shredline.plans.ingestion import run_batches
from shredline.sources.store import TableStore
from shredline.spec import MappingSpec

SPEC = MappingSpec.from_dict({"tables": [
    {"name": "Cust", "document_type": "P", "write_order": 1, "primary_key": "cid", "key_columns": ["cid"],
     "fields": [{"name": "cid", "path": "cid", "key": True}, {"name": "name", "path": "info.name", "max_length": 5}]},
    {"name": "Dev", "document_type": "P", "write_order": 2, "parent_table": "Cust", "is_repeated": True,
     "repeated_path": "devices", "key_columns": ["cid", "dev_id"],
     "fields": [{"name": "cid", "path": "cid", "key": True}, {"name": "dev_id", "path": "dev_id", "key": True},
                {"name": "n", "path": "n", "type": "BIGINT"}]},
]})


def _msgs(spark, docs):
    rows = [(i, json.dumps(d).encode()) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "seq bigint, value binary")


DOCS = [
    {"document_type": "P", "created_at": "2026-01-01T00:00:02Z", "cid": "c1", "info": {"name": "Ann"},
     "devices": [{"dev_id": "d1", "n": 1}, {"dev_id": "d2", "n": "x"}]},
    {"document_type": "P", "created_at": "2026-01-01T00:00:01Z", "cid": "c1", "info": {"name": "Old"}},
    {"document_type": "P", "created_at": "2026-01-01T00:00:03Z", "cid": "c1", "info": {"name": None},
     "devices": {"dev_id": "d1", "n": 20.0}},
    {"document_type": "P", "created_at": "2026-01-01T00:00:04Z", "cid": "c2", "info": {"name": "Toolong"},
     "devices": [{"dev_id": "d9", "n": 2}]},
    {"done": True},
    {"document_type": "p", "created_at": "2026-01-01T00:00:05Z", "cid": "c3"},
]


def _run(spark, store, version, docs):
    return ingest_batch(spark, _msgs(spark, docs), SPEC, "P", store, version)


def test_ingest_gates_validates_and_merges(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    res = _run(spark, store, 0, DOCS)
    cust = {r.cid: r.name for r in res.tables["Cust"].collect()}
    assert cust == {"c1": "Ann"}
    dev = {(r.cid, r.dev_id): r.n for r in res.tables["Dev"].collect()}
    assert dev == {("c1", "d1"): 20}
    rej = {(r.seq, r.stage, r.table_name) for r in res.rejects.collect()}
    assert (0, "schema", "Dev") in rej and (3, "schema", "Cust") in rej and (3, "reference", "Dev") in rej
    assert (5, "route", None) in rej and not any(r[0] == 4 for r in rej)
    again = _run(spark, store, 1, DOCS)
    assert {r.cid: r.name for r in again.tables["Cust"].collect()} == cust
    assert again.admitted.count() == 0


def test_batches_and_recovery_match_single_run(spark):
    single = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    one = _run(spark, single, 0, DOCS)
    batched = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    res = run_batches(spark, _msgs(spark, DOCS), SPEC, "P", batched, 3, interrupt={1})
    for t in ("Cust", "Dev"):
        assert sorted(res.tables[t].collect()) == sorted(one.tables[t].collect())
    assert batched.committed() == [0, 1, 2]
    assert sorted(res.checkpoints.collect()) == sorted(one.checkpoints.collect())
    assert res.checkpoints.where(F.col("entity_name") == "Cust_c1").count() == 1


def test_seq_batches_follow_the_rank_rule(spark):
    from shredline.plans.ingest import seq_batches

    for total, n in ((23, 10), (7, 10), (100, 3)):
        seqs = [s * 3 + 5 for s in range(total)]
        df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
        got = {r.seq: r.batch for r in seq_batches(df, n).collect()}
        for rank, s in enumerate(seqs):
            want = max(b for b in range(n) if (b * total) // n <= rank)
            assert got[s] == want


def test_a_batch_writes_only_its_own_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    stored = spark.createDataFrame([(f"c{i}", "Kept") for i in range(50)], "cid string, name string")
    day = lambda n, cid, name: {"document_type": "P", "created_at": f"2026-01-0{n}T00:00:00Z", "cid": cid, "info": {"name": name}}
    run = lambda version, *docs: ingest_batch(spark, _msgs(spark, docs), SPEC, "P", store, version, initial_tables={"Cust": stored})
    run(0, day(1, "c1", "One"), day(1, "new", None))
    result = run(1, day(2, "c1", None), day(2, "c2", "Two"))
    assert sorted(r.cid for r in store.read("Cust", 1).collect()) == ["c1", "c2"]
    table = {r.cid: r.name for r in result.tables["Cust"].collect()}
    assert table == {f"c{i}": "Kept" for i in range(50)} | {"c1": "One", "c2": "Two", "new": None}
    served = Served(store, SPEC, "P", {"Cust": stored})
    assert {r.cid: r.name for r in served.table("Cust", 0).collect()} == table | {"c2": "Kept"}
    served.rebase(1)
    assert {r.cid: r.name for r in Served(store, SPEC, "P").table("Cust", 1).collect()} == table
    assert sorted(served.checkpoints(1).collect()) == sorted(result.checkpoints.collect())


def test_changes_are_captured_while_merging(spark):
    table = SPEC.table("Cust")
    cells = lambda rows, batch: T.cells(spark.createDataFrame(rows, "cid string, name string"), table, batch)
    stored = cells([("a", "A"), ("b", "B"), ("c", None), ("d", "D")], -1).union(cells([("b", "Bo")], 0))
    batch = cells([("a", "A"), ("b", "Bea"), ("c", "C"), ("e", None), ("d", None)], 1)
    got = {tuple(r) for r in T.merged_changes(stored, batch, table).collect()}
    assert got == {("b", "UPDATE", "Bea"), ("c", "UPDATE", "C"), ("e", "INSERT", None)}
