"""Ingestion of a small made-up topic: stated results, commits and restarts."""

import datetime as dt
import json
import os

import pytest

from shredline.operators import documents
from shredline.operators import shred as shredder
from shredline.plans import ingestion, shredding
from shredline.plans import inputs as I
from shredline.sources.store import TableStore
from shredline.spec import MappingSpec


def message(seq, created, customer="CUS1", **account):
    # invented for the test
    doc = {"document_type": "CustomerProfile", "created_at": created, "customer_id": customer,
           "personal_info": {"first_name": "Ada"}, "account_info": {"account_id": "ACC1", **account}}
    return seq, f"m{seq}", customer, dt.datetime(2026, 1, 1), bytearray(json.dumps(doc).encode())


@pytest.fixture(scope="module")
def topic(spark, small_dir, tmp_path_factory):
    """The mapping of the data folder with a topic of five messages."""
    folder = str(tmp_path_factory.mktemp("topic"))
    for name in ("table_map", "column_map"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = [
        message(1, "2026-03-02T00:00:00Z", status="active", balance=5),
        message(2, "2026-03-01T00:00:00Z", status="late"),
        message(3, "2026-03-03T00:00:00Z", balance=7.5),
        message(4, "2026-03-01T00:00:00Z", customer="CUS2", status="new"),
        message(5, "2026-03-04T00:00:00Z", status="closed"),
    ]
    schema = "seq long, message_id string, msg_key string, publish_time timestamp, value binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/customer_messages.parquet")
    spark.createDataFrame([("Customers_CUS2", dt.datetime(2026, 2, 1))], "entity_name string, last_timestamp timestamp").write.parquet(
        f"{folder}/gate_checkpoints.parquet")
    spark.createDataFrame([("ACC9", "CUS9", "old", None, 1.0, None)],
                          "account_id string, customer_id string, status string, start_date date, balance double, last_payment_date date"
                          ).write.parquet(f"{folder}/stored_accounts.parquet")
    return folder


EXPECTED = {("CUS1", "ACC1", "closed", 7.5), ("CUS2", "ACC1", "new", None), ("CUS9", "ACC9", "old", 1.0)}


def accounts(df):
    return {(r.customer_id, r.account_id, r.status, r.balance) for r in df.collect()}


def test_current_accounts_take_the_last_value_of_every_column(spark, topic):
    got = {(r.customer_id, r.account_id, r.status, float(r.balance) if r.balance else None, r.versions_applied)
           for r in shredding.current_accounts(spark, topic).collect()}
    assert got == {("CUS1", "ACC1", "closed", 7.5, 3), ("CUS2", "ACC1", "new", None, 1)}


def test_restart_after_a_crash_and_a_half_written_cut(spark, topic, tmp_path):
    root = str(tmp_path / "store")
    # what an interrupted first attempt leaves: a cut without its completion mark
    os.makedirs(f"{root}/_input/_temporary/0")
    run = lambda: ingestion.run_batches(
        spark, I.table(spark, topic, "customer_messages"), I.mapping(spark, topic), I.CUSTOMER, TableStore(spark, root), 2,
        initial_tables={"Accounts": I.table(spark, topic, "stored_accounts")},
        initial_checkpoints=I.table(spark, topic, "gate_checkpoints"), interrupt={1})
    assert accounts(run().tables["Accounts"]) == EXPECTED
    assert TableStore(spark, root).committed() == [0, 1]
    assert accounts(run().tables["Accounts"]) == EXPECTED  # nothing is left to do


def test_only_a_missing_folder_means_nothing_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "new"))
    assert store.last_committed() is None and store.committed() == []
    store.commit(3)
    assert TableStore(spark, store.root).last_committed() == 3


def test_a_mapping_needs_table_keys():
    with pytest.raises(ValueError, match="key_columns"):
        MappingSpec.from_dict({"tables": [{"name": "Accounts", "document_type": "D", "primary_key": "customer_id",
                                           "fields": {"customer_id": "customer_id"}}]})


def test_batches_are_parsed_together(spark, topic, tmp_path, monkeypatch):
    parsed = []
    prepare = documents.prepare_documents
    monkeypatch.setattr(documents, "prepare_documents", lambda messages, spec: parsed.append(1) or prepare(messages, spec))
    result = ingestion.run_batches(
        spark, I.table(spark, topic, "customer_messages"), I.mapping(spark, topic), I.CUSTOMER, TableStore(spark, str(tmp_path / "store")), 2,
        initial_tables={"Accounts": I.table(spark, topic, "stored_accounts")}, initial_checkpoints=I.table(spark, topic, "gate_checkpoints"))
    assert len(parsed) == 1
    assert accounts(result.tables["Accounts"]) == EXPECTED


def test_batches_are_shredded_together(spark, topic, tmp_path, monkeypatch):
    flat = []
    shred = shredder.shred_flat_tables
    monkeypatch.setattr(shredder, "shred_flat_tables", lambda docs, *args: flat.append(1) or shred(docs, *args))
    result = ingestion.run_batches(
        spark, I.table(spark, topic, "customer_messages"), I.mapping(spark, topic), I.CUSTOMER, TableStore(spark, str(tmp_path / "store")), 2,
        initial_tables={"Accounts": I.table(spark, topic, "stored_accounts")}, initial_checkpoints=I.table(spark, topic, "gate_checkpoints"))
    assert len(flat) == 1
    assert accounts(result.tables["Accounts"]) == EXPECTED
