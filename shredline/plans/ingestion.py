"""Ingestion jobs over a data folder: customer and product topics into their tables,
with rejects, reference checks, batching, crash recovery, deletes and changes.

Each job writes its tables into a fresh run folder under the shared folder
(``spark.checkpoint.dir``) and returns a table read back from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shredline.operators import shred as S
from shredline.operators import tables as T
from shredline.plans import common as C
from shredline.plans import inputs as I
from shredline.plans.ingest import FALLTHROUGH, NEWER_ONLY, IngestResult, Served, checked_rows, ingest_batch, numbered_changes, parse_messages, seq_batches, table_groups
from shredline.session import configure, in_parallel, materialize, new_run_dir, spread
from shredline.sources.store import TableStore, read_if_present
from shredline.spec import MappingSpec, TableSpec

ACCOUNT_COLUMNS = ["customer_id", "account_id", "status", "start_date", "balance", "last_payment_date"]
BATCHES = 10
INPUT_BATCH = "input_batch"
"""Batch of stored messages and rows, a name that no table column should have."""


def customer_run(spark: SparkSession, data_dir: str, rule: str = NEWER_ONLY) -> IngestResult:
    """Ingests the customer topic into its eight tables, from the stored state."""
    spec = I.mapping(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "ingest-customers"))
    return ingest_batch(
        spark,
        I.table(spark, data_dir, "customer_messages"),
        spec,
        I.CUSTOMER,
        store,
        version=0,
        initial_tables={"Accounts": I.table(spark, data_dir, "stored_accounts")},
        initial_checkpoints=I.table(spark, data_dir, "gate_checkpoints"),
        rule=rule,
    )


def product_run(spark: SparkSession, data_dir: str) -> IngestResult:
    """Ingests the product topic into its three tables, which start empty."""
    spec = I.mapping(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "ingest-products"))
    return ingest_batch(
        spark,
        I.table(spark, data_dir, "product_messages"),
        spec,
        I.PRODUCT,
        store,
        version=0,
        initial_checkpoints=I.table(spark, data_dir, "gate_checkpoints"),
    )


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer topic into the eight customer tables; returns the final Accounts."""
    return customer_run(spark, data_dir).tables["Accounts"].select(*ACCOUNT_COLUMNS)


def ingest_customers_fallthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ingestion where a stale document may pass through a later table's
    entity; returns the final Accounts."""
    return customer_run(spark, data_dir, FALLTHROUGH).tables["Accounts"].select(*ACCOUNT_COLUMNS)


def ingest_customer_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Devices table customer ingestion leaves."""
    return customer_run(spark, data_dir).tables["Devices"]


def ingest_customer_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Tickets table customer ingestion leaves, with each ticket's own date."""
    return customer_run(spark, data_dir).tables["Tickets"]


def ingest_customer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Usage table customer ingestion leaves."""
    return customer_run(spark, data_dir).tables["Usage"]


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product topic into its three tables; returns the final ProductsProfile."""
    return product_run(spark, data_dir).tables["ProductsProfile"]


def ingest_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ProductFeatures table product ingestion leaves."""
    return product_run(spark, data_dir).tables["ProductFeatures"]


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customer ingestion rejected, counted by stage and target table."""
    return reject_counts(customer_run(spark, data_dir).rejects)


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Messages rejected per message-level stage, rows per row-level stage."""
    return rejects.groupBy("stage", "table_name").agg(F.count(F.lit(1)).alias("rejected"))


def isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects of customer ingestion per message, stage and table."""
    rej = customer_run(spark, data_dir).rejects
    return rej.groupBy("seq", "stage", "table_name").agg(F.count(F.lit(1)).alias("rejected_rows"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows customer ingestion rejected for a missing parent row."""
    rej = customer_run(spark, data_dir).rejects
    return rej.where(F.col("stage") == "reference").select("table_name", "seq", "pos")


def sink_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted, schema-valid Accounts rows merged into the stored Accounts table; a
    NULL in the batch never overwrites a stored value."""
    docs, spec = C.prepared(spark, data_dir)
    admitted = C.admitted_newer(spark, data_dir, docs, spec)
    adm_docs = C.admitted_documents(docs, admitted, I.CUSTOMER)
    t = spec.table("Accounts")
    rows = T.passing(T.validate(S.drop_empty_rows(S.shred_table(adm_docs, t), t), t))
    stored = I.table(spark, data_dir, "stored_accounts")
    store = TableStore(spark, new_run_dir(spark, "partial-upsert"))
    merged = store.write(T.merge_upsert(stored, rows, t), t.name, 0)
    store.commit(0)
    return merged.select(*ACCOUNT_COLUMNS)


def run_batches(spark: SparkSession, messages: DataFrame, spec: MappingSpec, document_type: str,
                store: TableStore, batches: int, initial_tables: dict | None = None,
                initial_checkpoints: DataFrame | None = None, interrupt: set[int] | None = None,
                newest_first: bool = False) -> IngestResult:
    """Ingests ``messages`` as ``batches`` consecutive batches by seq rank, each from
    the state the previous one committed.

    A run resumes from the store: committed batches are skipped and the first
    uncommitted one is redone from the state before it. ``interrupt`` lists batches
    that stop after their table writes and before checkpoints, as a crash there
    would; the run then restarts and redoes them.
    """
    # Parsing and shredding need no state: all messages are parsed, cut and shredded at once, and
    # stored partitioned by batch, so each batch reads only its own part. A restarted run reuses
    # these parts only if its first attempt marked them complete.
    configure(spark)
    parsed = parse_messages(spread(messages), spec)
    cut_path, done_path = f"{store.root}/_input", f"{store.root}/_input_complete"
    complete = read_if_present(spark, done_path, "batches int") is not None
    if not complete:
        seq_batches(materialize(parsed), batches).withColumnRenamed("batch", INPUT_BATCH).write.mode("overwrite").partitionBy(INPUT_BATCH).parquet(cut_path)
    cut = spark.read.schema(StructType([*parsed.schema.fields, StructField(INPUT_BATCH, IntegerType())])).parquet(cut_path)
    docs = cut.where(F.col("stage").isNull() & (F.col("routed_type") == document_type)).select(
        "seq", "doc", F.lit(None).cast("timestamp").alias("event_ts"), INPUT_BATCH)

    def shred(part: tuple[int, list[TableSpec]]) -> DataFrame:
        rows, path = checked_rows(docs, part[1], keep=(INPUT_BATCH,)), f"{store.root}/_input_rows{part[0]}"
        if not complete:
            rows.write.mode("overwrite").partitionBy(INPUT_BATCH).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    shredded = in_parallel(spark, shred, enumerate(table_groups(spec, document_type)))
    if not complete:
        spark.createDataFrame([(batches,)], "batches int").write.mode("overwrite").parquet(done_path)
    interrupt = set(interrupt or ())
    result = None
    b = 0
    while b < batches:
        last = store.last_committed()
        if last is not None and b <= last:
            b = last + 1
            continue
        part, *checked = [rows.where(F.col(INPUT_BATCH) == b).drop(INPUT_BATCH) for rows in (cut, *shredded)]
        crash = b in interrupt
        result = ingest_batch(spark, part, spec, document_type, store, version=b,
                              initial_tables=initial_tables, initial_checkpoints=initial_checkpoints,
                              stop_after_tables=crash, newest_first=newest_first, checked=checked)
        if crash:
            interrupt.discard(b)
            continue  # restart: the store shows b uncommitted, so b is redone
        b += 1
    if result is None:
        last = store.last_committed()
        served = Served(store, spec, document_type, initial_tables or {}, initial_checkpoints)
        result = IngestResult(last, served.tables(last), store.read("rejects", last), served.checkpoints(last),
                              store.read("admitted", last), store)
    return result


def _batched_customers(spark: SparkSession, data_dir: str, interrupt: set[int] | None = None) -> DataFrame:
    spec = I.mapping(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "ingest-batches"))
    result = run_batches(
        spark, I.table(spark, data_dir, "customer_messages"), spec, I.CUSTOMER, store, BATCHES,
        initial_tables={"Accounts": I.table(spark, data_dir, "stored_accounts")},
        initial_checkpoints=I.table(spark, data_dir, "gate_checkpoints"),
        interrupt=interrupt,
    )
    return result.tables["Accounts"].select(*ACCOUNT_COLUMNS)


def ingest_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ingestion as ten consecutive batches; returns the final Accounts."""
    return _batched_customers(spark, data_dir)


def recover_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten batches where one crashes between its table writes and checkpoint write
    and is redone on restart; ends with the same Accounts as an uninterrupted run."""
    return _batched_customers(spark, data_dir, interrupt={4})


def sink_upsert_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared Manufacturers rows applied in ten batches, each column keeping its
    latest version, so an older document never overwrites a newer one."""
    docs, spec = C.prepared(spark, data_dir, topic="product_messages")
    admitted = C.admitted_newer(spark, data_dir, docs, spec)
    adm_docs = materialize(seq_batches(C.admitted_documents(docs, admitted, I.PRODUCT), BATCHES), "batch")
    t = spec.table("Manufacturers")
    store = TableStore(spark, new_run_dir(spark, "upsert-newer"))
    current = spark.createDataFrame([], T.newer_store_schema(t))
    for b in range(BATCHES):
        rows = S.drop_empty_rows(S.shred_table(adm_docs.where(F.col("batch") == b), t), t)
        current = store.write(T.merge_upsert_newer(current, rows, t), t.name, b)
    return current.select("manufacturer_id", "name", "country", "last_event_ts")


def delete_customers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """After customer ingestion, erases the requested customers with every row below them and
    commits the tables that are left. Returns the published DELETE records and, per table,
    the rows deleted and remaining."""
    spec = I.mapping(spark, data_dir)
    result = customer_run(spark, data_dir)
    store, tables = result.store, {name: materialize(rows) for name, rows in result.tables.items()}
    deletes = I.table(spark, data_dir, "customer_deletes")
    remaining, deleted, rejected = T.cascade_delete(tables, spec, "Customers", deletes, "customer_id")
    version = result.version + 1
    # deletes do not reopen the gate
    store.rebase({t.name: T.cells(remaining[t.name], t) for t in spec.tables_for(I.CUSTOMER)} | {"checkpoints": result.checkpoints}, version)
    summary, changes = [], []
    for t in spec.tables_for(I.CUSTOMER):
        kept, gone = remaining[t.name], deleted[t.name]
        erased = gone.select(*t.key_columns, F.lit("DELETE").alias("mod_type"),
                             *[F.lit(None).alias(c) for c in t.column_names if c not in t.key_columns])
        changes.append(T.change_records(erased, t, F.current_timestamp()))
        flags = kept.select(F.lit(0).alias("_d")).unionByName(gone.select(F.lit(1).alias("_d")))
        summary.append(flags.agg(
            F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("rows_deleted"),
            F.coalesce(F.sum(1 - F.col("_d")), F.lit(0)).cast("bigint").alias("rows_remaining"),
        ).select(F.lit(t.name).alias("table_name"), "rows_deleted", "rows_remaining"))
    feed = store.write(numbered_changes(reduce(DataFrame.unionByName, changes), version), "change_feed", version)
    store.write(rejected, "delete_rejects", version)
    store.commit(version)
    return feed, reduce(DataFrame.unionByName, summary)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows deleted and remaining per table after erasing the requested customers."""
    return delete_customers(spark, data_dir)[1]


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net INSERT/UPDATE/DELETE per Accounts key between the stored Accounts and the
    table after customer ingestion; the changes are also published as change
    records into the run's change feed."""
    t = I.mapping(spark, data_dir).table("Accounts")
    result = customer_run(spark, data_dir)
    changes = materialize(T.merged_changes(result.stored[t.name], result.written[t.name], t))
    records = T.change_records(changes, t, F.current_timestamp())
    result.store.write(numbered_changes(records, result.version), "change_feed", result.version)
    return changes.select("customer_id", "account_id", "mod_type", "status", "start_date", "balance", "last_payment_date")
