"""Loading a data folder's tables and the mapping spec they describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shredline.session import configure
from shredline.spec import MappingSpec

MESSAGE_SCHEMA = "seq bigint, message_id string, msg_key string, publish_time timestamp, value binary"
CHANGE_RECORD_SCHEMA = (
    "record_id bigint, table_name string, mod_type string, commit_ts timestamp, "
    "server_transaction_id string, record_sequence string, "
    "mods array<struct<keys_json:string,new_values_json:string>>"
)
CHECKPOINT_SCHEMA = "entity_name string, last_timestamp timestamp"
ACCOUNTS_SCHEMA = (
    "account_id string, customer_id string, status string, start_date date, balance double, last_payment_date date"
)
DELETES_SCHEMA = "customer_id string, requested_at timestamp, reason string"

DECLARED = {
    "customer_messages": MESSAGE_SCHEMA,
    "product_messages": MESSAGE_SCHEMA,
    "relayed_product_messages": MESSAGE_SCHEMA,
    "change_records": CHANGE_RECORD_SCHEMA,
    "gate_checkpoints": CHECKPOINT_SCHEMA,
    "stored_accounts": ACCOUNTS_SCHEMA,
    "customer_deletes": DELETES_SCHEMA,
}

MAPPING_PATHS_SQL = """
WITH fields AS (
  SELECT DISTINCT table_name, column_name, ordinal, source_path FROM column_map WHERE source_path IS NOT NULL
), paths AS (
  SELECT table_name, first(source_path ORDER BY ordinal, column_name) AS first_path,
         first(source_path ORDER BY ordinal) FILTER (column_name = 'created_at') AS exact,
         first(source_path ORDER BY ordinal, column_name) FILTER (contains(lower(column_name), 'created_at')) AS alike
  FROM fields GROUP BY table_name
)
SELECT t.table_name, coalesce(exact, alike, 'created_at') AS event_time_path, coalesce(is_repeated, false) AS is_repeated,
       CASE WHEN is_repeated THEN coalesce(nullif(repeated_path, ''),
         split_part(CASE WHEN starts_with(first_path, '$.') THEN substr(first_path, 3) ELSE first_path END, '.', 1)) END AS repeated_path
FROM table_map t LEFT JOIN paths p USING (table_name)
WHERE coalesce(enabled, true)
"""
"""Where each enabled table's event time and rows are read (DuckDB)."""

CUSTOMER = "CustomerProfile"
PRODUCT = "ProductProfile"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, read with its declared schema when it has one."""
    configure(spark)
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mapping(spark: SparkSession, data_dir: str) -> MappingSpec:
    """The mapping spec held in the folder's ``table_map`` and ``column_map``."""
    return MappingSpec.from_tables(table(spark, data_dir, "table_map"), table(spark, data_dir, "column_map"))


def load_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each enabled table's documents keep their event time, and which array gives a
    repeated table its rows."""
    rows = [(t.name, t.event_time_path, t.is_repeated, t.repeated_path) for t in mapping(spark, data_dir).enabled_tables]
    return spark.createDataFrame(rows, "table_name string, event_time_path string, is_repeated boolean, repeated_path string")
