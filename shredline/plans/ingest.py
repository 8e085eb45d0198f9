"""Document ingestion: messages in, keyed tables, rejects and checkpoints out.

One call ingests one batch of messages for one document type:

1. parse, route and time-check every message (rejects: parse, route, time);
2. gate documents by entity freshness against the stored checkpoints;
3. shred admitted documents into each table of the type, parents first;
4. validate types, keys and lengths (rejects: schema);
5. check references against parents *after* their own upsert (rejects: reference);
6. append each key's accepted values to the stored table, tables in write order; a reader
   merges them with what is there, a NULL never overwriting a value;
7. write rejects, then the entities' new checkpoints, then the commit marker.

Every stage is a DataFrame transformation; the batch shuffles once for the gate and
once per table for the merge. Admitted documents are materialised once so the
per-table projections do not re-parse JSON.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shredline.operators import documents as D
from shredline.operators import gate as G
from shredline.operators import shred as S
from shredline.operators import tables as T
from shredline.session import configure, in_parallel, materialize, new_run_dir, spread
from shredline.sources.store import TableStore
from shredline.spec import MappingSpec, TableSpec, empty_table

REJECT_SCHEMA = "seq bigint, pos int, stage string, table_name string, reason string"
NEWER_ONLY = "newer_only"
FALLTHROUGH = "fallthrough"
RECORDS_A_VERSION = 1 << 40
"""Change record ids that one committed version of a store can use."""


@dataclass
class IngestResult:
    """One committed batch, and tables and state after it."""

    version: int
    tables: dict[str, DataFrame]
    rejects: DataFrame
    checkpoints: DataFrame
    admitted: DataFrame
    store: TableStore | None = None
    stored: dict[str, DataFrame] = field(default_factory=dict)
    """Cells of every table before the batch."""
    written: dict[str, DataFrame] = field(default_factory=dict)
    """Cells that the batch added."""


@dataclass
class Served:
    """The tables and gate state that a store serves for one document type. They begin with
    ``initial_tables`` and ``initial_checkpoints``; tables not given begin empty."""

    store: TableStore
    spec: MappingSpec
    document_type: str
    initial_tables: dict[str, DataFrame] = field(default_factory=dict)
    initial_checkpoints: DataFrame | None = None

    def cells(self, t: TableSpec, version: int | None) -> DataFrame:
        """A table's cells after a version (None: before the first)."""
        initial = self.initial_tables.get(t.name)
        initial = empty_table(self.store.spark, t) if initial is None else initial.select(*t.column_names)
        return self.store.rows(t.name, T.cells(initial, t), version)

    def table(self, name: str, version: int | None) -> DataFrame:
        t = self.spec.table(name)
        return T.current_rows(self.cells(t, version), t)

    def tables(self, version: int | None) -> dict[str, DataFrame]:
        return {t.name: self.table(t.name, version) for t in self.spec.tables_for(self.document_type)}

    def checkpoints(self, version: int | None) -> DataFrame:
        """The latest admitted time of every entity."""
        initial = G.empty_checkpoints(self.store.spark) if self.initial_checkpoints is None else self.initial_checkpoints
        initial = initial.select("entity_name", "last_timestamp")
        return self.store.rows("checkpoints", initial, version).groupBy("entity_name").agg(F.max("last_timestamp").alias("last_timestamp"))

    def rebase(self, version: int) -> None:
        """Writes full copies of all tables and of the gate state."""
        merged = {t.name: T.merge_cells(self.cells(t, version), t) for t in self.spec.tables_for(self.document_type)}
        self.store.rebase(merged | {"checkpoints": self.checkpoints(version)}, version)


def parse_messages(messages: DataFrame, spec: MappingSpec) -> DataFrame:
    """Every message parsed, routed and time-checked, with its gate candidates."""
    docs = G.add_candidates(D.prepare_documents(messages, spec), spec)
    return docs.select("seq", "doc", "document_type", "routed_type", "time_status", "event_times", "stage", "parse_status", "candidates")


def message_rejects(docs: DataFrame) -> DataFrame:
    """Message-level rejects from prepared documents: parse, route and time."""
    reason = (
        F.when(F.col("stage") == "parse", F.col("parse_status"))
        .when(F.col("stage") == "route", F.concat(F.lit("document_type: "), F.coalesce(F.col("document_type"), F.lit("missing"))))
        .otherwise(F.lit("created_at has no zone"))
    )
    return docs.where(F.col("stage").isin("parse", "route", "time")).select(
        "seq", F.lit(0).alias("pos"), "stage", F.lit(None).cast("string").alias("table_name"), reason.alias("reason")
    )


def admit(docs: DataFrame, spec: MappingSpec, checkpoints: DataFrame, rule: str = NEWER_ONLY,
          materialize_passes: bool = True) -> DataFrame:
    """Admitted documents ``seq, entity_name, event_ts`` (plus ``admitted_by`` for the
    fall-through rule) from prepared documents."""
    usable = docs.where(F.col("stage").isNull())
    wc = G.with_candidates(usable, spec)
    if rule == NEWER_ONLY:
        # The narrow rank-1 table is materialised: the two-level running maximum
        # reads it twice, and re-deriving candidates there would double the plan.
        first = materialize(G.first_candidates(wc))
        return G.admit_newer(first, checkpoints).withColumnRenamed("table_name", "admitted_by")
    cands = materialize(G.gate_candidates(wc))
    return G.admit_fallthrough(cands, checkpoints, spec, materialize=materialize if materialize_passes else None)


def table_groups(spec: MappingSpec, document_type: str) -> list[list[TableSpec]]:
    """Tables of a type that are shredded, checked and stored together: all with one row for each
    document, and each repeated table by itself."""
    tables = spec.tables_for(document_type)
    flat = [t for t in tables if not t.is_repeated]
    return [[t] for t in tables if t.is_repeated] + ([flat] if flat else [])


def checked_rows(docs: DataFrame, group: list[TableSpec], keep: tuple[str, ...] = ()) -> DataFrame:
    """Validated rows of one of the ``table_groups`` from documents ``(seq, doc, event_ts)``, with
    the columns of ``docs`` that ``keep`` names."""
    t = group[0]
    if t.is_repeated:
        return T.validate(S.drop_empty_rows(S.shred_table(docs, t, keep=keep), t), t)
    return T.validate_flat(S.shred_flat_tables(docs, group, keep), group)


def rows_by_table(stored: list[DataFrame], spec: MappingSpec, document_type: str) -> dict[str, DataFrame]:
    """Every table's rows, in write order, from the stored rows of all ``table_groups``."""
    group = {t.name: rows for tables, rows in zip(table_groups(spec, document_type), stored) for t in tables}
    return {t.name: group[t.name] if t.is_repeated else S.flat_rows(group[t.name].where(F.col(t.name).isNotNull()), t)
            for t in spec.tables_for(document_type)}


def check_tables(docs: DataFrame, spec: MappingSpec, document_type: str) -> dict[str, DataFrame]:
    """Rows of every table of a type from its documents ``(seq, doc, event_ts)``, validated and stored."""
    stored = in_parallel(docs.sparkSession, lambda group: materialize(checked_rows(docs, group)), table_groups(spec, document_type))
    return rows_by_table(stored, spec, document_type)


def schema_rejects(validated: DataFrame) -> DataFrame:
    bad = validated.where(F.size("failures") > 0)
    reason = F.array_join(F.transform("failures", lambda f: F.concat(f["column_name"], F.lit(": "), f["failure"])), "; ")
    return bad.select("seq", "pos", F.lit("schema").alias("stage"), "table_name", reason.alias("reason"))


def reference_rejects(orphans: DataFrame, parent: str | None) -> DataFrame:
    return orphans.select("seq", "pos", F.lit("reference").alias("stage"), "table_name",
                          F.lit(f"missing parent row in {parent}").alias("reason"))


def write_rejects(rejects: DataFrame, job: str) -> None:
    """Keeps what a job dropped, with stage and reason, in a run folder of its own."""
    rejects.write.parquet(f"{new_run_dir(rejects.sparkSession, job)}/rejects")


def write_levels(spec: MappingSpec, tables: list[TableSpec]) -> list[list[TableSpec]]:
    """Tables in write order, cut into levels that can be written at once: a table comes in a
    later level than the earlier tables it refers to, and one without a parent after all
    earlier tables."""
    level: dict[str, int] = {}
    for t in tables:
        earlier = [level[p] for p, _, _ in T.reference_checks(spec, t) if p in level] if t.parent_table else list(level.values())
        level[t.name] = max(earlier, default=-1) + 1
    return [[t for t in tables if level[t.name] == n] for n in range(max(level.values(), default=-1) + 1)]


def ingest_batch(
    spark: SparkSession,
    messages: DataFrame,
    spec: MappingSpec,
    document_type: str,
    store: TableStore,
    version: int,
    initial_tables: dict[str, DataFrame] | None = None,
    initial_checkpoints: DataFrame | None = None,
    rule: str = NEWER_ONLY,
    stop_after_tables: bool = False,
    newest_first: bool = False,
    checked: list[DataFrame] | None = None,
) -> IngestResult:
    """Ingests one batch of messages, raw or from ``parse_messages``, and commits it as ``version``.

    State comes from the committed batches before ``version`` on top of ``initial_tables`` and
    ``initial_checkpoints`` (tables not given start empty). Only rows of the batch are written.
    Later batches win over earlier ones; with ``newest_first`` the event time alone decides,
    so that rows shared by several entities do not depend on the batches.
    ``stop_after_tables`` ends the batch after the table writes, before checkpoints
    and commit, as a crash there would; rerunning the batch then redoes it.
    ``checked`` has the ``checked_rows`` of the batch's documents for each of the ``table_groups``,
    where many batches were shredded at once; those of admitted documents count.
    """
    configure(spark)
    served = Served(store, spec, document_type, initial_tables or {}, initial_checkpoints)
    tables, before = spec.tables_for(document_type), store.last_committed(before=version)

    docs = messages if "candidates" in messages.columns else materialize(parse_messages(spread(messages), spec))
    admitted = store.write(admit(docs, spec, served.checkpoints(before), rule), "admitted", version)

    times = admitted.select("seq", "event_ts")
    # Stored: the rows feed the row count, the reference check, the merge and the rejects,
    # and re-deriving them four times costs more than one write.
    if checked is None:
        own = spread(docs.where(F.col("routed_type") == document_type).select("seq", "doc"))
        validated = check_tables(materialize(own.join(times, "seq")), spec, document_type)
    else:
        passed = in_parallel(spark, lambda rows: materialize(rows.drop("event_ts").join(times, "seq")), checked)
        validated = rows_by_table(passed, spec, document_type)

    stored = dict(zip([t.name for t in tables], in_parallel(spark, lambda t: served.cells(t, before), tables)))
    # tables later in the write order count as they were before the batch
    parents, written, orphans = dict(stored), {}, {}

    def append(t: TableSpec) -> DataFrame:
        valid, orphans[t.name] = T.check_references(T.passing(validated[t.name]), spec, t, parents)
        return store.write(T.merge_cells(T.cells(valid, t, 0 if newest_first else version), t), t.name, version)

    def write_counts() -> DataFrame:
        counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, rows in validated.items()]
        return store.write(reduce(DataFrame.unionByName, counts), "shredded_rows", version)

    def write_batch_rejects() -> DataFrame:
        missing = [orphans[t.name] if t.name in orphans else T.check_references(T.passing(validated[t.name]), spec, t, parents)[1] for t in tables]
        rejects = [message_rejects(docs), *map(schema_rejects, validated.values()),
                   *[reference_rejects(rows, t.parent_table) for t, rows in zip(tables, missing)]]
        return store.write(reduce(DataFrame.unionByName, rejects), "rejects", version)

    # Rejects need the parents of the last level, not the level itself, so they are written beside it.
    levels = write_levels(spec, tables)
    for i, level in enumerate(levels):
        beside = [write_counts] * (i == 0) + [write_batch_rejects] * (i == len(levels) - 1)
        results = in_parallel(spark, lambda job: job(), [*beside, *[partial(append, t) for t in level]])
        written |= {t.name: cells for t, cells in zip(level, results[len(beside):])}
        parents |= {t.name: stored[t.name].unionByName(written[t.name]) for t in level}
    rej = results[len(beside) - 1]
    if not stop_after_tables:
        newest = admitted.groupBy("entity_name").agg(F.max("event_ts").alias("last_timestamp"))
        store.write(newest, "checkpoints", version)
        store.commit(version)
    after = {t.name: T.current_rows(parents[t.name], t) for t in tables}
    return IngestResult(version, after, rej, served.checkpoints(version), admitted, store, stored, written)


def seq_batches(messages: DataFrame, n: int) -> DataFrame:
    """Adds ``batch``: messages cut into ``n`` batches by seq rank, batch b holding
    ranks floor(b*N/n) up to floor((b+1)*N/n) - 1, i.e. b = ceil((r+1)*n/N) - 1.

    The rank comes from a range-partitioned sort plus per-partition counts, so no
    single task sorts all messages.
    """
    total = max(messages.count(), 1)
    ranked = rank_by(messages, "seq")
    b = F.floor(((F.col("_rank") + 1) * F.lit(n) + F.lit(total - 1)) / F.lit(total)) - 1
    return ranked.withColumn("batch", b.cast("int")).drop("_rank")


def rank_by(df: DataFrame, col: str) -> DataFrame:
    """0-based dense position of each row by a unique column, without a global window:
    rows are range-partitioned, and each partition's offset is the count of rows
    in earlier partitions."""
    parts = df.repartitionByRange(col).withColumn("_pid", F.spark_partition_id())
    parts = materialize(parts)
    counts = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    wl = Window.partitionBy("_pid").orderBy(col)
    # offsets has one row per range partition (bounded by the shuffle partition
    # count, never by the data), so broadcasting it is safe at any scale.
    return parts.join(F.broadcast(offsets), "_pid").withColumn(
        "_rank", (F.col("_off") + F.row_number().over(wl) - 1).cast("bigint")
    ).drop("_pid", "_off")


def numbered_changes(changes: DataFrame, version: int) -> DataFrame:
    """Adds ``record_id`` to change records with one mod each: their position by table and
    key, counted on from the version's first id. A retried run gives the same ids."""
    keyed = changes.withColumn("_key", F.struct("table_name", F.col("mods")[0]["keys_json"]))
    return rank_by(keyed, "_key").withColumn(
        "record_id", F.col("_rank") + F.lit(version * RECORDS_A_VERSION)).drop("_rank", "_key")
