"""Jobs over raw messages: parsing, control split, routing, event time, id and path rules.

Each job takes ``(spark, data_dir)``, reads the folder's tables and returns a
DataFrame; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shredline.functions import values as X
from shredline.functions import variant as V
from shredline.operators import documents as D
from shredline.plans import common as C
from shredline.plans import inputs as I
from shredline.plans.ingest import message_rejects, write_rejects
from shredline.session import spread
from shredline.spec import EVENT_TIME_FIELD

CONTROL_SPLIT_SQL = r"""
SELECT seq,
       CASE WHEN regexp_replace(try(decode(value)),
                 '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$',
                 '', 'g') = '{"done": true}'
            THEN 'control' ELSE 'data' END AS kind
FROM customer_messages
"""
"""Each message tagged 'control' or 'data' by its stripped UTF-8 text (DuckDB)."""


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customer documents: ``seq, document_type, created_at`` (root strings). Messages
    that are neither documents nor control messages go to rejects."""
    docs, _ = C.prepared(spark, data_dir)
    write_rejects(message_rejects(docs).where(F.col("stage") == "parse"), "parse-documents")
    return docs.where(F.col("parse_status") == D.DOCUMENT).select(
        "seq", "document_type", V.as_string(V.child(F.col("doc"), EVENT_TIME_FIELD)).alias("created_at"))


def split_control_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer message tagged 'control' or 'data'."""
    return D.split_control_messages(spread(I.table(spark, data_dir, "customer_messages")))


def route_document_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-topic documents whose type has enabled tables, with their primary id. Documents
    of other types go to rejects."""
    docs, spec = C.prepared(spark, data_dir)
    write_rejects(message_rejects(docs).where(F.col("stage") == "route"), "route-documents")
    return D.route_document_type(docs.where(F.col("parse_status") == D.DOCUMENT), spec)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time status ('ok', 'no_zone', 'invalid') and instant of each document."""
    docs = D.parse_documents(spread(I.table(spark, data_dir, "customer_messages")))
    return D.with_event_time(docs).select("seq", F.col("time_status").alias("status"), "event_ts")


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identifier rule applied to each document's root ``customer_id``."""
    docs = D.parse_documents(spread(I.table(spark, data_dir, "customer_messages")))
    v = V.child(F.col("doc"), "customer_id")
    return docs.where(v.isNotNull()).select("seq", X.normalize_id(v).alias("customer_id"))


def path_first_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate-key paths of the customer tables resolved by the first-element rule."""
    docs, spec = C.prepared(spark, data_dir)
    paths = []
    for t in spec.tables_for(I.CUSTOMER):
        if t.gate_key_path and t.gate_key_path not in paths:
            paths.append(t.gate_key_path)
    d = C.routed(docs, I.CUSTOMER).select("seq", "doc")
    d = V.resolve_paths(d, [(f"_p{i}", p, V.FIRST_ELEMENT, None) for i, p in enumerate(paths)])
    entries = F.array(*[
        F.struct(F.lit(p).alias("path"), V.as_text(F.col(f"_p{i}")).alias("value")) for i, p in enumerate(paths)
    ])
    return d.select("seq", F.explode(entries).alias("e")).select("seq", "e.path", "e.value")


def path_root_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values of the Tickets columns for each support ticket, element-relative with
    fallback to the document root."""
    docs, spec = C.prepared(spark, data_dir)
    t = spec.table("Tickets")
    d = C.routed(docs, I.CUSTOMER).select("seq", "doc")
    d = V.resolve_paths(d, [("_base", t.repeated_path, V.ROOT_FALLBACK, None)])
    e = d.select("seq", "doc", F.posexplode(V.elements(F.col("_base"))).alias("pos", "_ctx"))
    cols = t.mapped_columns
    e = V.resolve_paths(e, [(f"_c{i}", c.path, V.ROOT_FALLBACK, "_ctx") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), V.as_text(F.col(f"_c{i}")).alias("value"))
        for i, c in enumerate(cols)
    ])
    return e.select("seq", F.col("pos").cast("int").alias("pos"), F.explode(entries).alias("x")).select(
        "seq", "pos", "x.column_name", "x.value"
    )
