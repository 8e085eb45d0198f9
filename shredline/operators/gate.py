"""Freshness gate: admit a document only when it advances its entity's event time.

An *entity* is ``<table>_<key>`` for a table that can gate the document. The gate is
a running maximum per entity over arrival order, seeded by stored checkpoints:
a document passes when its event time is strictly later than the checkpoint and
than every earlier document of the same entity. A rejected document never exceeds
the running maximum, so the maximum over all earlier documents equals the maximum
over admitted ones; that keeps the rule a plain window, no iteration.

One entity may carry a large share of all traffic. The running maximum is therefore
computed in two levels: per (entity, block of arrival positions) aggregates first,
a prefix maximum over those (small) block rows, then a window within each block.
No task ever holds all of one entity's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shredline.functions import variant as V
from shredline.spec import MappingSpec

DEFAULT_BLOCK_SPAN = 1 << 20
"""Arrival positions per block of the two-level running maximum."""

CANDIDATES = "array<struct<table_name:string,entity_name:string,event_ts:timestamp>>"
CHECKPOINT_SCHEMA = "entity_name string, last_timestamp timestamp"


def with_candidates(docs: DataFrame, spec: MappingSpec) -> DataFrame:
    """Adds ``candidates``: ``array<struct<table_name, entity_name, event_ts>>`` of the
    tables that can gate each document, in ascending write order, each with the event time
    at its own ``event_time_path``.

    ``docs`` needs ``doc``, ``routed_type``, ``time_status`` and ``event_times``. A
    document whose time has no zone is removed; a table whose time is unparseable or
    missing is no candidate. A table qualifies when it is enabled, of the document's
    type, has a gate key path whose value (first-element rule) is truthy, and, for a
    repeated table, its repeated path holds a non-empty list. The entity name is
    ``<table>_<key>`` with the key as text (strings untrimmed).
    """
    d = docs if "candidates" in docs.columns else add_candidates(docs, spec)
    return d.where(F.col("routed_type").isNotNull() & (F.col("time_status") != "no_zone"))


def add_candidates(docs: DataFrame, spec: MappingSpec) -> DataFrame:
    """``with_candidates`` that keeps every row. A stage that parses documents adds them there, so
    that the gate reads this small column instead of the documents."""
    d = docs
    gating, times = spec.gating_tables, spec.event_time_paths
    if not gating:
        return d.withColumn("candidates", F.array().cast(CANDIDATES))
    keys = {path: f"_gk{i}" for i, path in enumerate(dict.fromkeys(t.gate_key_path for t in gating))}
    lists = {path: f"_rp{i}" for i, path in enumerate(dict.fromkeys(t.repeated_path for t in gating if t.is_repeated and t.repeated_path))}
    d = V.resolve_paths(d, [(name, path, V.FIRST_ELEMENT, None) for path, name in [*keys.items(), *lists.items()]])
    # Several tables can share a key: its text is made once, NULL where it does not count.
    d = d.withColumns({f"{name}_kind": V.kind(F.col(name)) for name in keys.values()})
    d = d.withColumns({f"{name}_text": F.when(V.is_truthy(F.col(name), F.col(f"{name}_kind")), V.as_text(F.col(name))) for name in keys.values()})
    items = []
    for t in gating:
        key = F.col(f"{keys[t.gate_key_path]}_text")
        ok = (F.col("routed_type") == F.lit(t.document_type)) & key.isNotNull()
        if t.is_repeated and t.repeated_path:
            ok = ok & V.element(F.col(lists[t.repeated_path]), 0).isNotNull()
        entity, event_ts = F.concat(F.lit(t.name + "_"), key), F.col("event_times")[times.index(t.event_time_path)]
        items.append(F.when(ok & event_ts.isNotNull(), F.array(F.struct(
            F.lit(t.name).alias("table_name"), entity.alias("entity_name"), event_ts.alias("event_ts")))).otherwise(F.array().cast(CANDIDATES)))
    # Joined lists, not one filtered list: what a lambda function filters is not compiled.
    arr = F.concat(*items)
    temps = [*lists.values(), *[name + end for name in keys.values() for end in ("", "_kind", "_text")]]
    return d.withColumn("candidates", arr).drop(*temps)


def gate_candidates(docs_with_candidates: DataFrame) -> DataFrame:
    """One row per (document, candidate): ``seq, rank, table_name, entity_name, event_ts``."""
    return docs_with_candidates.select(
        "seq", F.posexplode("candidates").alias("_pos", "_c")
    ).select(
        "seq",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_c.table_name").alias("table_name"),
        F.col("_c.entity_name").alias("entity_name"),
        F.col("_c.event_ts").alias("event_ts"),
    )


def first_candidates(docs_with_candidates: DataFrame) -> DataFrame:
    """The rank-1 candidate of each document that has one:
    ``seq, table_name, entity_name, event_ts``."""
    first = F.get(F.col("candidates"), 0)
    return docs_with_candidates.where(F.size("candidates") > 0).select(
        "seq",
        first["table_name"].alias("table_name"),
        first["entity_name"].alias("entity_name"),
        first["event_ts"].alias("event_ts"),
    )


def empty_checkpoints(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CHECKPOINT_SCHEMA)


def checkpoint_lookup(gated: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Stored checkpoint of each document's gate entity: adds ``last_timestamp``
    (NULL when unseen) and ``seen``. Exact, case-sensitive entity match."""
    cp = checkpoints.select("entity_name", "last_timestamp", F.lit(True).alias("_seen"))
    return gated.join(cp, "entity_name", "left").withColumn(
        "seen", F.coalesce(F.col("_seen"), F.lit(False))
    ).drop("_seen")


def prior_max(
    rows: DataFrame,
    checkpoints: DataFrame | None,
    key: str = "entity_name",
    order: str = "seq",
    value: str = "event_ts",
    block_span: int = DEFAULT_BLOCK_SPAN,
) -> DataFrame:
    """Adds ``prior_ts``: the greatest of the key's checkpoint and ``value`` over all
    earlier rows (by ``order``) of the same key. NULL when there is neither.

    Two-level scan so a hot key is split across blocks of ``block_span`` positions:
    block maxima are aggregated map-side, a prefix maximum runs over block rows
    only, and the final window is partitioned by (key, block).
    """
    blk = F.floor(F.col(order) / F.lit(block_span)).cast("bigint")
    r = rows.withColumn("_blk", blk)
    blocks = r.groupBy(key, "_blk").agg(F.max(value).alias("_bmax"))
    w_blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_bmax").over(w_blocks)).drop("_bmax")
    if checkpoints is not None:
        cp = checkpoints.select(F.col("entity_name").alias(key), F.col("last_timestamp").alias("_cp"))
        blocks = blocks.join(cp, key, "left").withColumn(
            "_before", F.greatest(F.col("_before"), F.col("_cp"))
        ).drop("_cp")
    w_rows = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = r.join(blocks, [key, "_blk"], "left").withColumn(
        "prior_ts", F.greatest(F.col("_before"), F.max(value).over(w_rows))
    )
    return out.drop("_blk", "_before")


def admit_newer(
    gated: DataFrame, checkpoints: DataFrame | None, block_span: int = DEFAULT_BLOCK_SPAN
) -> DataFrame:
    """Documents whose event time is strictly later than everything their entity
    has seen (checkpoint and earlier arrivals). Equal times are not later, so
    redeliveries are dropped; every advancing version passes.

    ``gated`` needs ``seq, entity_name, event_ts``; extra columns pass through.
    """
    p = prior_max(gated, checkpoints, block_span=block_span)
    return p.where(F.col("prior_ts").isNull() | (F.col("event_ts") > F.col("prior_ts"))).drop("prior_ts")


def admit_fallthrough(
    candidates: DataFrame,
    checkpoints: DataFrame | None,
    spec: MappingSpec,
    block_span: int = DEFAULT_BLOCK_SPAN,
    materialize=None,
) -> DataFrame:
    """The sequential rule of trying candidates in rank order: the first table whose
    entity advances admits the document, and only that entity's time moves.

    A table's entity only moves when that table admits, so one newer-only pass per
    gating table, in write order, over the documents no earlier table admitted, is
    exact. ``materialize`` (e.g. a reliable checkpoint) cuts lineage between passes.
    Returns ``seq, admitted_by, entity_name, event_ts``.
    """
    admitted = None
    order = [t.name for t in spec.gating_tables]
    for name in order:
        c = candidates.where(F.col("table_name") == name).select("seq", "entity_name", "event_ts")
        if admitted is not None:
            c = c.join(admitted.select("seq"), "seq", "left_anti")
        a = admit_newer(c, checkpoints, block_span).withColumn("admitted_by", F.lit(name))
        admitted = a if admitted is None else admitted.unionByName(a)
        if materialize is not None:
            admitted = materialize(admitted)
    if admitted is None:
        return candidates.sparkSession.createDataFrame(
            [], "seq bigint, admitted_by string, entity_name string, event_ts timestamp"
        )
    return admitted.select("seq", "admitted_by", "entity_name", "event_ts")


def checkpoint_advance(checkpoints: DataFrame, admitted: DataFrame) -> DataFrame:
    """New checkpoint table: per entity, the greatest of its stored time and its
    admitted event times. Map-side partial aggregation keeps hot entities cheap."""
    new = admitted.select("entity_name", F.col("event_ts").alias("last_timestamp"))
    return (
        checkpoints.select("entity_name", "last_timestamp")
        .unionByName(new)
        .groupBy("entity_name")
        .agg(F.max("last_timestamp").alias("last_timestamp"))
    )


def checkpoint_progress(checkpoints: DataFrame, target: int) -> DataFrame:
    """``entity_count, target, reached``: how many entities are checkpointed and
    whether that meets the completion target."""
    return checkpoints.agg(F.count("entity_name").alias("entity_count")).select(
        "entity_count",
        F.lit(target).cast("bigint").alias("target"),
        (F.col("entity_count") >= F.lit(target)).alias("reached"),
    )


def approx_distinct_entities(first: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct entities per gating table and overall
    (``table_name`` NULL). Mergeable sketches, so no entity list is ever shuffled."""
    return first.rollup("table_name").agg(
        F.approx_count_distinct("entity_name", rsd).cast("double").alias("distinct_entities")
    )
