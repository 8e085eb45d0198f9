"""Messages to documents: decode, strip, parse, split control messages, route by type.

A message is a row ``(seq, value)`` where ``value`` is the UTF-8 JSON body (binary or
string) and ``seq`` its unique, increasing arrival position. Everything here is a
narrow projection: no shuffle, one pass over the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shredline.functions import values as X
from shredline.functions import variant as V
from shredline.spec import EVENT_TIME_FIELD, MappingSpec

CONTROL_TEXT = '{"done": true}'
"""Exact stripped body of the control message that marks the end of input."""

# parse_status values
DOCUMENT = "document"
CONTROL = "control"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"


def _body_text(value: Column, is_binary: bool) -> tuple[Column, Column]:
    if is_binary:
        text = value.cast("string")
        return text, F.is_valid_utf8(text)
    return value, F.lit(True)


def classify_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``body`` (stripped text), ``parse_status`` and ``doc`` (the parsed object).

    ``parse_status`` is 'document' for a JSON object, 'control' for the control text,
    and 'bad_utf8', 'bad_json' or 'not_object' for rejected messages. ``doc`` is set
    only for documents.
    """
    is_binary = dict(messages.dtypes)[value_col] == "binary"
    text, valid = _body_text(F.col(value_col), is_binary)
    # Trimming looks at every character. Most bodies are objects without white space around them.
    body = F.when(text.startswith("{") & text.endswith("}"), text).otherwise(X.strip(text))
    parsed = F.try_parse_json(F.col("body"))
    looks_object = F.col("body").startswith("{") & F.col("body").endswith("}")
    # The variant parser stops after the first value; as a list, the body must hold just one.
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    status = (
        F.when(~F.col("_valid") | F.col("_valid").isNull(), F.lit(BAD_UTF8))
        .when(F.col("body") == F.lit(CONTROL_TEXT), F.lit(CONTROL))
        .when(F.col("doc").isNull() | ~F.coalesce(one_value, F.lit(False)), F.lit(BAD_JSON))
        .when(~looks_object, F.lit(NOT_OBJECT))
        .otherwise(F.lit(DOCUMENT))
    )
    return (
        messages.withColumn("_valid", valid)
        .withColumn("body", F.when(F.col("_valid"), body))
        .withColumn("doc", parsed)
        .withColumn("parse_status", status)
        .withColumn("doc", F.when(F.col("parse_status") == DOCUMENT, F.col("doc")))
        .drop("_valid")
    )


def split_control_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """``(seq, kind)``: 'control' when the stripped UTF-8 body is exactly the control
    text, else 'data' (including invalid UTF-8 and other spellings)."""
    is_binary = dict(messages.dtypes)[value_col] == "binary"
    text, valid = _body_text(F.col(value_col), is_binary)
    is_control = F.coalesce(valid & (X.strip(text) == F.lit(CONTROL_TEXT)), F.lit(False))
    return messages.select("seq", F.when(is_control, "control").otherwise("data").alias("kind"))


def parse_documents(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Accepted documents: ``seq``, ``doc`` and the root ``document_type`` and
    ``created_at`` when they are JSON strings (as given)."""
    c = classify_messages(messages, value_col).where(F.col("parse_status") == DOCUMENT)
    return c.select(
        "seq",
        "doc",
        V.as_string(V.child(F.col("doc"), "document_type")).alias("document_type"),
        V.as_string(V.child(F.col("doc"), EVENT_TIME_FIELD)).alias("created_at"),
    )


def with_primary_id(docs: DataFrame, spec: MappingSpec) -> DataFrame:
    """Adds ``primary_id``: the id at the gate key of the routed type's first table
    (lowest write order), as text; NULL when absent, null or not a scalar."""
    requests, firsts = [], []
    for i, dtype in enumerate(spec.document_types):
        first = spec.tables_for(dtype)[0]
        if first.gate_key_path:
            requests.append((f"_pid{i}", first.gate_key_path, V.FIRST_ELEMENT, None))
            firsts.append((dtype, f"_pid{i}"))
    d = V.resolve_paths(docs, requests)
    expr = F.lit(None).cast("string")
    for dtype, name in firsts:
        v = F.col(name)
        k = V.kind(v)
        scalar = ~(k.startswith("OBJECT") | k.startswith("ARRAY"))
        expr = F.when(F.col("routed_type") == dtype, F.when(scalar, V.as_text(v))).otherwise(expr)
    return d.withColumn("primary_id", expr).drop(*[n for _, n in firsts])


def route_documents(docs: DataFrame, spec: MappingSpec) -> DataFrame:
    """Adds ``routed_type``: the document type when it equals (exactly) the type of an
    enabled table, else NULL. ``docs`` needs ``doc`` and ``document_type``."""
    types = spec.document_types
    return docs.withColumn(
        "routed_type",
        F.when(F.col("document_type").isin(types) & (F.col("document_type") != ""), F.col("document_type")),
    )


def route_document_type(docs: DataFrame, spec: MappingSpec) -> DataFrame:
    """Routed documents: ``seq, document_type, primary_id``."""
    r = with_primary_id(route_documents(docs, spec).where(F.col("routed_type").isNotNull()), spec)
    return r.select("seq", F.col("routed_type").alias("document_type"), "primary_id")


def with_event_time(docs: DataFrame, spec: MappingSpec | None = None) -> DataFrame:
    """Adds the event times of documents, read where the mapping's gating tables keep them
    (without a mapping, and by default, in the root's ``created_at``).

    ``event_times`` has a UTC instant for every path of ``spec.event_time_paths``, NULL where
    there is none. ``event_ts`` is the first of them. ``time_status`` is 'no_zone' if a time
    that counts for the document's type lacks a zone, else 'ok' or 'invalid'."""
    paths = spec.event_time_paths if spec else [EVENT_TIME_FIELD]
    d = V.resolve_paths(docs, [(f"_time{i}", p.removeprefix("$."), V.FIRST_ELEMENT, None) for i, p in enumerate(paths)])
    d = d.withColumns({f"_time{i}": V.as_string(F.col(f"_time{i}")) for i in range(len(paths))})
    no_zone = F.lit(False)
    for i, path in enumerate(paths):
        missing = X.event_time_status(F.col(f"_time{i}")) == "no_zone"
        if len(paths) > 1:
            missing = missing & F.col("routed_type").isin([t.document_type for t in spec.gating_tables if t.event_time_path == path])
        no_zone = no_zone | F.coalesce(missing, F.lit(False))
    d = d.withColumn("event_times", F.array(*[X.parse_instant(F.col(f"_time{i}")) for i in range(len(paths))])).withColumn("_no_zone", no_zone)
    first = F.coalesce(*[F.col("event_times")[i] for i in range(len(paths))])
    status = F.when(F.col("_no_zone"), "no_zone").when(first.isNotNull(), "ok").otherwise("invalid")
    return d.withColumns({"time_status": status, "event_ts": first}).drop("_no_zone", *[f"_time{i}" for i in range(len(paths))])


def prepare_documents(messages: DataFrame, spec: MappingSpec, value_col: str = "value") -> DataFrame:
    """One row per message with everything later stages need.

    Columns added: ``body``, ``parse_status``, ``doc``, ``document_type``,
    ``routed_type``, ``time_status``, ``event_ts``, ``event_times`` and ``stage``: NULL for a usable
    document, 'parse', 'route' or 'time' for a rejected message, 'control' for the
    control message.
    """
    c = classify_messages(messages, value_col)
    c = c.withColumn("document_type", V.as_string(V.child(F.col("doc"), "document_type")))
    c = route_documents(c, spec)
    c = with_event_time(c, spec)
    stage = (
        F.when(F.col("parse_status") == CONTROL, F.lit("control"))
        .when(F.col("parse_status") != DOCUMENT, F.lit("parse"))
        .when(F.col("routed_type").isNull(), F.lit("route"))
        .when(F.col("time_status") == "no_zone", F.lit("time"))
    )
    return c.withColumn("stage", stage)
