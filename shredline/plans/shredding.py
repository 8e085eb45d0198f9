"""Jobs that shred customer documents and report on the rows: per-table rows, value
rules, generated ids, version collapse, grouping and write order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from shredline.functions import values as X
from shredline.functions import variant as V
from shredline.operators import shred as S
from shredline.operators import tables as T
from shredline.plans import common as C
from shredline.plans import inputs as I
from shredline.plans.ingest import check_tables, schema_rejects, write_rejects
from shredline.session import materialize, new_run_dir
from shredline.sources.store import TableStore


def _routed_customer_docs(spark: SparkSession, data_dir: str):
    docs, spec = C.prepared(spark, data_dir)
    return C.routed(docs, I.CUSTOMER).select("seq", "doc", "event_ts"), spec


def _admitted_customer_docs(spark: SparkSession, data_dir: str, with_checkpoints: bool = True):
    docs, spec = C.prepared(spark, data_dir, gated=True)
    admitted = C.admitted_newer(spark, data_dir, docs, spec, with_checkpoints)
    return C.admitted_documents(docs, admitted, I.CUSTOMER), spec


def shred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Accounts row (as text) per routed customer document."""
    docs, spec = _routed_customer_docs(spark, data_dir)
    t = spec.table("Accounts")
    return S.shred_table(docs, t).select("seq", *t.column_names)


def shred_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Devices row per element of each routed customer document's devices."""
    docs, spec = _routed_customer_docs(spark, data_dir)
    t = spec.table("Devices")
    return S.shred_table(docs, t).select("seq", "pos", *t.column_names)


def shred_multi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each customer table receives from each routed document."""
    docs, spec = _routed_customer_docs(spark, data_dir)
    return S.row_counts(S.shred_document_tables(docs, spec, I.CUSTOMER, materialize)).where(F.col("row_count") > 0)


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and dropped per customer table by the all-NULL rule."""
    docs, spec = _routed_customer_docs(spark, data_dir)
    parts = []
    wide = materialize(S.shred_flat_tables(docs, spec.tables_for(I.CUSTOMER)))
    for t in spec.tables_for(I.CUSTOMER):
        rows = S.shred_table(docs, t) if t.is_repeated else S.flat_rows(wide, t)
        business = [c.name for c in t.mapped_columns]
        empty = F.coalesce(*[F.col(c) for c in business]).isNull() if business else F.lit(False)
        parts.append(rows.agg(
            F.sum(F.when(~empty, 1).otherwise(0)).cast("bigint").alias("rows_kept"),
            F.sum(F.when(empty, 1).otherwise(0)).cast("bigint").alias("rows_dropped"),
        ).select(F.lit(t.name).alias("table_name"),
                 F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"),
                 F.coalesce("rows_dropped", F.lit(0)).alias("rows_dropped")))
    return reduce(DataFrame.unionByName, parts)


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing column of the customer tables' shredded rows, with its failure. Rows with
    a failure go to rejects."""
    docs, spec = _routed_customer_docs(spark, data_dir)
    checked = [rows.where(F.size("failures") > 0).select("table_name", "seq", "pos", "failures")
               for rows in check_tables(docs, spec, I.CUSTOMER).values()]
    failing = materialize(reduce(DataFrame.unionByName, checked))
    write_rejects(schema_rejects(failing), "enforce-schema")
    return T.schema_failures(failing)


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every generated identifier of the customer tables' shredded rows."""
    docs, spec = _routed_customer_docs(spark, data_dir)
    parts = []
    for t in spec.tables_for(I.CUSTOMER):
        rows = S.drop_empty_rows(S.shred_table(docs, t, flag_generated=True), t)
        ids = [c.name for c in t.mapped_columns if c.is_id]
        if not ids:
            continue
        value = F.col("_vals")[F.col("column_name")]
        parts.append(
            rows.select("table_name", "seq", "pos",
                        F.map_from_arrays(F.array(*[F.lit(c) for c in ids]), F.array(*[F.col(c) for c in ids])).alias("_vals"),
                        F.explode("generated").alias("column_name"))
            .select("table_name", "seq", "pos", "column_name", value.alias("generated_id"))
        )
    return reduce(DataFrame.unionByName, parts)


def normalize_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-id value rule on the Plans value columns of each customer document."""
    docs, spec = _routed_customer_docs(spark, data_dir)
    t = spec.table("Plans")
    names = ["plan_name", "plan_type", "price_per_month", "data_limit_gb", "call_minutes", "sms_limit"]
    d = V.resolve_paths(docs, [(f"_v{i}", t.column(n).path, V.ROOT_FALLBACK, None) for i, n in enumerate(names)])
    return d.select("seq", *[X.normalize_value(F.col(f"_v{i}")).alias(n) for i, n in enumerate(names)])


def required_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing's required ``payment_method`` with its default filled in."""
    docs, spec = _routed_customer_docs(spark, data_dir)
    t = spec.table("Billing")
    return S.shred_table(docs, t).select("seq", "payment_method")


def collapse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net effect of all admitted versions of each Customers row."""
    docs, spec = _admitted_customer_docs(spark, data_dir)
    t = spec.table("Customers")
    rows = S.drop_empty_rows(S.shred_table(docs, t), t)
    return T.collapse_versions(rows, t, order=["event_ts", "seq", "pos"], count_as="versions")


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's current account from out-of-order partial updates, with no
    prior state: last non-null value per column, and how many versions applied."""
    docs, spec = _admitted_customer_docs(spark, data_dir, with_checkpoints=False)
    t = spec.table("Accounts")
    rows = S.shred_table(docs, t, flag_generated=True).where(F.size("generated") == 0)
    out = T.collapse_versions(rows, t, order=["event_ts", "seq", "pos"], count_as="versions_applied")
    return out.select("customer_id", "account_id", "status", "balance", "last_payment_date", "versions_applied")


def _admitted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, spec = _admitted_customer_docs(spark, data_dir)
    tables = S.shred_document_tables(docs, spec, I.CUSTOMER, materialize)
    return reduce(DataFrame.unionByName,
                  [rows.select("table_name", "seq", "pos", "event_ts", "customer_id") for rows in tables.values()])


def group_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per (customer, table) of one admitted batch."""
    return T.group_by_entity(_admitted_rows(spark, data_dir))


def order_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rank of each pending row within its customer."""
    spec = I.mapping(spark, data_dir)
    rows = _admitted_rows(spark, data_dir)
    return T.order_mutations(rows, spec).select("table_name", "seq", "pos", "customer_id", "write_rank")


def sink_ordered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one admitted batch to all customer tables, parents first, and reports
    each table's write rank and distinct keys written."""
    docs, spec = _admitted_customer_docs(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "ordered-tables"))
    summary = []
    shredded = S.shred_document_tables(docs, spec, I.CUSTOMER, materialize)
    for rank, t in enumerate(spec.tables_for(I.CUSTOMER), start=1):
        rows = shredded[t.name]
        keys = list(t.key_columns)
        complete = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        written = store.write(T.collapse_versions(complete, t), t.name, 0)
        summary.append(written.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(t.name).alias("table_name"), F.lit(rank).alias("write_rank"), "rows_written"))
    return reduce(DataFrame.unionByName, summary)
