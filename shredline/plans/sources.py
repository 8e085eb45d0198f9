"""Source and sink jobs over a data folder: messages out of documents, stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shredline.operators import documents as D
from shredline.plans import inputs as I
from shredline.session import new_run_dir
from shredline.sources import messages as M


def sink_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted customer document re-serialised as one JSON message, written
    as a message table."""
    docs = D.parse_documents(I.table(spark, data_dir, "customer_messages"))
    return M.write_messages(M.document_messages(docs), f"{new_run_dir(spark, 'messages')}/messages")


def publish_json_arrays(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Publishes documents held in JSON-array files as numbered messages: read every
    file, number elements by file name then array position, write the message table."""
    return M.write_messages(M.number_messages(M.read_json_arrays(spark, path), ["file_name", "pos"]), out_path)
