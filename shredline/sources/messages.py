"""Message sources and sinks: JSON-array files in, one message per document out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shredline.functions import variant as V

#: Bytes of a JSON text that surely fit one parsed value, whose own bound is 128 MiB.
PARSED_WHOLE = 100 << 20


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Files that each hold one JSON array: one row per element, in file order.

    ``file_name`` (base name), ``pos`` (0-based) and ``value`` (the element as JSON
    text). A file that is not a JSON array yields nothing. Each file is parsed whole
    in one task (a JSON array cannot be split), and files are read in parallel. A file
    too large to be parsed whole stops the job with an error that names it.
    """
    name = F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    too_large = F.octet_length("value") > PARSED_WHOLE
    raw = spark.read.text(path, wholetext=True).select(
        name.alias("file_name"),
        F.when(too_large, F.raise_error(F.concat(F.lit("too large to parse as one JSON array, split it: "), name)).cast("variant"))
        .otherwise(F.try_parse_json(F.col("value"))).alias("_v"),
    )
    return raw.select("file_name", F.posexplode(F.coalesce(V.as_array(F.col("_v")),
                                                           F.array().cast("array<variant>"))).alias("pos", "_e")
                      ).select("file_name", F.col("pos").cast("bigint").alias("pos"), F.to_json("_e").alias("value"))


def number_messages(elements: DataFrame, order: list[str]) -> DataFrame:
    """``seq, value``: messages numbered from 0 in ``order`` (e.g. file name, then
    array position). Numbering uses a range-partitioned sort plus per-partition
    offsets, so no single task orders all messages."""
    from shredline.plans.ingest import rank_by
    keyed = elements.withColumn("_key", F.struct(*[F.col(c) for c in order]))
    return rank_by(keyed, "_key").select(F.col("_rank").alias("seq"), "value")


def document_messages(docs: DataFrame) -> DataFrame:
    """Each parsed document as one UTF-8 JSON message ``(seq, value)``; every key and
    value is kept, nulls included."""
    return docs.select("seq", F.to_json("doc").alias("value"))


def write_messages(messages: DataFrame, path: str) -> DataFrame:
    """Writes messages as a new message table (Parquet) and reads it back. An existing
    path is an error: the sink never replaces data it did not write."""
    messages.write.mode("errorifexists").parquet(path)
    return messages.sparkSession.read.parquet(path)
