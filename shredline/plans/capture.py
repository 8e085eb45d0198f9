"""Changes of every table that a run altered, published as change records and exported
to one change log per table.

A run's new rows are merged with the stored rows of their keys. Each changed row becomes one
change record in the layout that the change export reads, so ingestion, capture, export
and replay form a closed loop: replaying a table's log over the table from before the
run gives the table after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from shredline.operators import cdc
from shredline.operators import tables as T
from shredline.plans import inputs as I
from shredline.plans.ingest import IngestResult, numbered_changes
from shredline.plans.ingestion import customer_run, delete_customers, product_run
from shredline.session import materialize, new_run_dir
from shredline.sources import changes as L
from shredline.spec import MappingSpec, TableSpec, spark_type


def captured(result: IngestResult, spec: MappingSpec) -> DataFrame:
    """Change records of every table that a batch wrote to."""
    return reduce(DataFrame.unionByName, [
        T.change_records(T.merged_changes(result.stored[t.name], written, t), t, F.current_timestamp())
        for t, written in ((spec.table(name), written) for name, written in result.written.items())])


def export(records: DataFrame, spec: MappingSpec, root: str) -> dict[str, DataFrame]:
    """Appends change records to the logs under ``root``; the rows appended per log."""
    return L.append_logs(materialize(cdc.export_mods(records)), spec, root, 0)


def all_logs(logs: dict[str, DataFrame], tables: list[TableSpec], keys_only: bool = False) -> DataFrame:
    """The rows of several logs together: ``log_name, mod_type, record_timestamp``, then every
    column (or key column) of ``tables``, NULL where a log's table lacks it."""
    types: dict[str, str] = {}
    for t in tables:
        for c in t.columns:
            if not keys_only or c.name in t.key_columns:
                types.setdefault(c.name, spark_type(c.data_type))
    parts = [logs[t.log_name].select(
        F.lit(t.log_name).alias("log_name"), "mod_type", "record_timestamp",
        *[(F.col(c) if c in t.column_names and (not keys_only or c in t.key_columns) else F.lit(None)).cast(kind).alias(c)
          for c, kind in types.items()]) for t in tables if t.log_name in logs]
    return reduce(DataFrame.unionByName, parts)


def ingest_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole service once: both topics into their tables, the changes of every table
    captured and exported. Returns the rows of all change logs."""
    spec = I.mapping(spark, data_dir)
    customers, products = customer_run(spark, data_dir), product_run(spark, data_dir)
    changes = captured(customers, spec).unionByName(captured(products, spec))
    feed = customers.store.write(numbered_changes(changes, customers.version), "change_feed", customers.version)
    logs = export(feed, spec, new_run_dir(spark, "service-export"))
    return all_logs(logs, spec.tables_for(I.CUSTOMER) + spec.tables_for(I.PRODUCT))


def delete_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged DELETEs of erasing the requested customers, one for each removed row."""
    spec = I.mapping(spark, data_dir)
    feed, _ = delete_customers(spark, data_dir)
    logs = export(feed, spec, new_run_dir(spark, "delete-export"))
    return all_logs(logs, spec.tables_for(I.CUSTOMER), keys_only=True)
