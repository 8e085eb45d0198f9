"""Shared steps of the jobs: prepared documents, gate admissions, admitted documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shredline.operators import documents as D
from shredline.operators import gate as G
from shredline.plans import inputs as I
from shredline.session import materialize, spread
from shredline.spec import MappingSpec

DOC_COLUMNS = ["seq", "doc", "document_type", "routed_type", "time_status", "event_ts", "event_times", "stage", "parse_status"]


def prepared(spark: SparkSession, data_dir: str, topic: str = "customer_messages",
             spec: MappingSpec | None = None, gated: bool = False) -> tuple[DataFrame, MappingSpec]:
    """Every message of a topic with parse, route and time results, materialised once
    in the shared folder so later stages read parsed documents instead of
    re-parsing (and re-planning) the JSON. ``gated`` stores the gate candidates with them, for
    jobs that go on to the gate."""
    spec = spec or I.mapping(spark, data_dir)
    msgs = spread(I.table(spark, data_dir, topic))
    docs = D.prepare_documents(msgs, spec)
    if gated:
        return materialize(G.add_candidates(docs, spec).select(*DOC_COLUMNS, "candidates")), spec
    return materialize(docs.select(*DOC_COLUMNS)), spec


def routed(docs: DataFrame, document_type: str | None = None) -> DataFrame:
    d = docs.where(F.col("parse_status") == D.DOCUMENT).where(F.col("routed_type").isNotNull())
    if document_type:
        d = d.where(F.col("routed_type") == document_type)
    return d


def first_candidates(docs: DataFrame, spec: MappingSpec) -> DataFrame:
    """Rank-1 gate candidate of each usable document, materialised (a narrow table)."""
    return materialize(G.first_candidates(G.with_candidates(docs.where(F.col("stage").isNull()), spec)))


def admitted_newer(spark: SparkSession, data_dir: str, docs: DataFrame, spec: MappingSpec,
                   with_checkpoints: bool = True) -> DataFrame:
    """Documents the newer-only gate admits: ``seq, table_name, entity_name, event_ts``."""
    cps = I.table(spark, data_dir, "gate_checkpoints") if with_checkpoints else None
    return G.admit_newer(first_candidates(docs, spec), cps)


def admitted_documents(docs: DataFrame, admitted: DataFrame, document_type: str) -> DataFrame:
    """``seq, doc, event_ts`` of admitted documents of one type, with the time that admitted them."""
    return (
        docs.where(F.col("routed_type") == document_type)
        .select("seq", "doc")
        .join(admitted.select("seq", "event_ts"), "seq")
    )
