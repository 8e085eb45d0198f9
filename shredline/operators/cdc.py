"""Change export: change records in, append-only per-table change logs out.

A change record is ``(record_id, table_name, mod_type, commit_ts, mods)`` where each
mod holds the key columns and the new values as JSON objects. Records are flattened
to one row per mod, system tables and stream-control mods are skipped, keys are
merged into the new values, and each mod is projected onto its table's typed layout.
Per-record decisions (where the mod list is cut) use array functions on the record
itself, so the export needs no shuffle beyond removing repeated deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from shredline.functions import values as X
from shredline.spec import MappingSpec, TableSpec, spark_type

SYSTEM_PREFIX = "change_stream_"
"""Case-sensitive prefix of the change stream's own tables."""
SYSTEM_NAMES = ["spanner_sys"]
"""Names of system tables, matched in any letter case."""
CONTROL_KEYS = ["PartitionToken", "State", "ScheduledAt", "RunningAt", "FinishedAt", "Watermark"]
"""Top-level keys that mark a mod as stream-control data, matched case-sensitively."""

LOG_META = ["record_timestamp", "mod_type"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record_id: repeated deliveries carry identical rows."""
    return records.dropDuplicates(["record_id"])


def filter_system_tables(records: DataFrame, prefix: str = SYSTEM_PREFIX,
                         names: list[str] | None = None) -> DataFrame:
    """Drops records of system tables: names starting with ``prefix`` (case-sensitive,
    a literal prefix, no wildcards) or equal to one of ``names`` in any case."""
    names = [n.lower() for n in (SYSTEM_NAMES if names is None else names)]
    t = F.col("table_name")
    return records.where(~t.startswith(prefix) & ~F.lower(t).isin(names))


def _mod_checks(m: Column) -> Column:
    nv = m["new_values_json"]
    stripped = X.strip(nv)
    blank = nv.isNull() | (stripped == "")
    parsed = F.try_parse_json(nv)
    is_obj = stripped.startswith("{") & parsed.isNotNull()
    return F.struct(
        blank.alias("blank"),
        (~blank & ~F.coalesce(is_obj, F.lit(False))).alias("malformed"),
        parsed.alias("parsed"),
    )


def with_mod_status(records: DataFrame, control_keys: list[str] | None = None) -> DataFrame:
    """Adds ``bad``: per mod, true when its new values are null or blank, malformed
    (not a JSON object), or carry a control key; and ``kept_mods``: how many mods come
    before the first bad one."""
    keys = CONTROL_KEYS if control_keys is None else control_keys
    checked = records.withColumn("_chk", F.transform("mods", _mod_checks))

    def is_bad(c: Column) -> Column:
        has_control = F.lit(False)
        for k in keys:
            has_control = has_control | F.try_variant_get(c["parsed"], "$['" + k + "']", "variant").isNotNull()
        return c["blank"] | c["malformed"] | F.coalesce(has_control, F.lit(False))

    out = checked.withColumn("bad", F.transform("_chk", is_bad)).withColumn(
        "malformed", F.transform("_chk", lambda c: c["malformed"])
    ).drop("_chk")
    first_bad = F.array_position(F.col("bad"), True)
    return out.withColumn(
        "kept_mods", F.when(first_bad == 0, F.size("mods")).otherwise(first_bad - 1).cast("int")
    )


def explode_mods(records: DataFrame) -> DataFrame:
    """One row per mod: ``record_id, mod_index, table_name, mod_type,
    record_timestamp, keys_json, new_values_json`` (plus any status columns)."""
    extra = [c for c in ("bad", "malformed", "kept_mods") if c in records.columns]
    e = records.select("record_id", "table_name", "mod_type", F.col("commit_ts").alias("record_timestamp"),
                       *extra, F.posexplode("mods").alias("mod_index", "m"))
    cols = ["record_id", F.col("mod_index").cast("int").alias("mod_index"), "table_name", "mod_type",
            "record_timestamp", F.col("m.keys_json").alias("keys_json"),
            F.col("m.new_values_json").alias("new_values_json")]
    if "bad" in extra:
        cols.append(F.get(F.col("bad"), F.col("mod_index")).alias("bad"))
        cols.append(F.get(F.col("malformed"), F.col("mod_index")).alias("malformed"))
        cols.append("kept_mods")
    return e.select(*cols)


def kept_mods(records: DataFrame, cut_off: bool = True) -> DataFrame:
    """Exploded mods the export delivers. With ``cut_off`` (the default) a record
    keeps only the mods before its first bad mod; otherwise only bad mods are
    skipped and later good mods of the same record still pass."""
    e = explode_mods(with_mod_status(records))
    keep = (F.col("mod_index") < F.col("kept_mods")) if cut_off else ~F.col("bad")
    return e.where(keep)


def merge_keys(mods: DataFrame) -> DataFrame:
    """Adds ``merged``: every top-level entry of the new values and of the keys as
    ``map<string,string>``, the key's value winning on a clash. Values are JSON text
    for containers, numbers as written, strings unquoted, JSON null as NULL."""
    nv = F.coalesce(F.from_json("new_values_json", "map<string,string>"), F.create_map().cast("map<string,string>"))
    ks = F.coalesce(F.from_json("keys_json", "map<string,string>"), F.create_map().cast("map<string,string>"))
    return mods.withColumn("_nv", nv).withColumn("_ks", ks).withColumn(
        "merged",
        F.map_concat(F.map_filter("_nv", lambda k, v: ~F.array_contains(F.map_keys("_ks"), k)), F.col("_ks")),
    ).drop("_nv", "_ks")


def convert_change_value(text: Column, data_type: str) -> Column:
    """A merged change value converted to a column type; NULL when it does not convert.
    Numeric text converts to BIGINT (when integral) or DOUBLE."""
    dt = data_type.upper()
    if dt in ("BIGINT", "INT64"):
        d = X.to_double_strict(text)
        return F.when(text.rlike(X.INTEGER_RE), text.try_cast("bigint")).when(
            d.isNotNull() & (d == F.floor(d)), d.try_cast("bigint"))
    return X.convert(text, dt).cast(spark_type(dt))


def project_table(mods: DataFrame, table: TableSpec | None) -> DataFrame:
    """The table's columns (in order) from ``merged``, typed; absent or unconvertible
    values are NULL and extra names are dropped. With no table layout only the stamp
    ``record_timestamp, mod_type`` remains."""
    cols = []
    if table is not None:
        cols = [convert_change_value(F.element_at(F.col("merged"), F.lit(c.name)), c.data_type).alias(c.name)
                for c in table.columns]
    keep = [c for c in ("record_id", "mod_index") if c in mods.columns]
    return mods.select(*keep, *cols, *LOG_META)


def matches_table(table: TableSpec) -> Column:
    return F.lower(F.col("table_name")) == F.lit(table.name.lower())


def declared(mods: DataFrame, spec: MappingSpec) -> Column:
    return F.lower(F.col("table_name")).isin([t.name.lower() for t in spec.tables])


def export_mods(records: DataFrame, cut_off: bool = True) -> DataFrame:
    """Distinct, non-system records flattened to delivered mods with merged values."""
    return merge_keys(kept_mods(distinct_records(filter_system_tables(records)), cut_off))


def table_log(mods: DataFrame, table: TableSpec) -> DataFrame:
    """Rows of one table's change log: its typed columns, then ``record_timestamp``
    and ``mod_type``; ``record_id, mod_index`` are kept for replay order."""
    return project_table(mods.where(matches_table(table)), table)


def reject_mods(records: DataFrame, spec: MappingSpec) -> DataFrame:
    """Mods the export cannot deliver: every mod of a record of an undeclared table
    ('undeclared_table'), else a malformed mod within the delivered prefix or the mod
    that ends it ('malformed')."""
    e = explode_mods(with_mod_status(filter_system_tables(distinct_records(records))))
    undeclared = ~declared(e, spec)
    reason = (
        F.when(undeclared, F.lit("undeclared_table"))
        .when(F.col("malformed") & (F.col("mod_index") <= F.col("kept_mods")), F.lit("malformed"))
    )
    return e.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("record_id", "mod_index", "reason")


def staging_rows(mods: DataFrame, spec: MappingSpec) -> DataFrame:
    """Untyped staging rows for every declared table: ``table_name`` (declared
    spelling), ``mod_type, record_timestamp, data_json`` (merged values as a JSON
    object of strings) and ``day`` (UTC date of the commit)."""
    name = F.lit(None).cast("string")
    for t in spec.tables:
        name = F.when(matches_table(t), F.lit(t.name)).otherwise(name)
    return mods.where(declared(mods, spec)).select(
        name.alias("table_name"), "mod_type", "record_timestamp",
        F.to_json("merged").alias("data_json"), F.to_date("record_timestamp").alias("day"),
    )


def replay_log(log: DataFrame, table: TableSpec) -> DataFrame:
    """Rebuilds a table from its change log in (record_timestamp, record_id,
    mod_index) order: INSERT and UPDATE set their non-null columns, DELETE removes
    the row. Per key only the versions after its last DELETE count, and each column
    takes its last non-null value among them, so no row-by-row replay is needed."""
    keys = list(table.key_columns)
    vcols = [c for c in table.column_names if c not in keys]
    ordv = F.struct("record_timestamp", "record_id", "mod_index")
    r = log
    for k in keys:
        r = r.where(F.col(k).isNotNull())
    last_delete = r.where(F.col("mod_type") == "DELETE").groupBy(*keys).agg(F.max(ordv).alias("_del"))
    live = r.where(F.col("mod_type").isin("INSERT", "UPDATE")).join(last_delete, keys, "left").where(
        F.col("_del").isNull() | (ordv > F.col("_del")))
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordv)).alias(c) for c in vcols]
    return live.groupBy(*keys).agg(*aggs).select(*table.column_names)


def state_history(log: DataFrame, table: TableSpec, block_seconds: int = 86400) -> DataFrame:
    """The periods in which a row of a replayed log (see ``replay_log``) stayed as it was:
    ``valid_from``, ``valid_to`` (NULL: still so) and the table's columns.

    Changes of one commit time count together. Periods of a key never overlap; a deleted row
    has none until it is set again, with nothing carried over.

    For each column the latest value so far is a running maximum of (change, value), and so is
    the latest delete; a value counts if it is later than that. Maxima of whole blocks of time
    are carried over to the next block, so a key with very many changes is split over tasks."""
    keys = list(table.key_columns)
    values = [c for c in table.column_names if c not in keys]
    change = F.struct("record_timestamp", "record_id", "mod_index")
    sets = F.col("mod_type") != "DELETE"
    latest = {"_gone": F.when(~sets, change), "_set": F.when(sets, change)} | {
        f"_{i}": F.when(sets & F.col(c).isNotNull(), F.struct(change.alias("at"), F.col(c).alias("value"))) for i, c in enumerate(values)}
    rows = log.dropna(subset=keys).where(F.col("mod_type").isin("INSERT", "UPDATE", "DELETE"))
    rows = rows.groupBy(*keys, F.col("record_timestamp").alias("valid_from")).agg(*[F.max(v).alias(n) for n, v in latest.items()])
    rows = rows.withColumn("_block", F.floor(F.unix_seconds("valid_from") / block_seconds))

    blocks = rows.groupBy(*keys, "_block").agg(*[F.max(n).alias(n) for n in latest])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_block", *[F.max(n).over(earlier).alias(f"{n}_block") for n in latest])
    before = Window.partitionBy(*keys, "_block").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(blocks, [*keys, "_block"]).withColumns({f"{n}_before": F.greatest(F.max(n).over(before), f"{n}_block") for n in latest})
    rows = rows.withColumns({n: F.greatest(n, f"{n}_before") for n in latest})

    def state(when: str) -> list[Column]:
        """Whether the row is there, and its values."""
        gone = F.col(f"_gone{when}")
        there = lambda at: at.isNotNull() & (gone.isNull() | (at > gone))
        return [there(F.col(f"_set{when}"))] + [F.when(there(F.col(f"_{i}{when}.at")), F.col(f"_{i}{when}.value")) for i in range(len(values))]

    differs = reduce(lambda a, b: a | b, [~new.eqNullSafe(old) for new, old in zip(state(""), state("_before"))])
    there, *now = state("")
    turns = rows.where(differs).select(*keys, "_block", "valid_from", there.alias("_there"), *[v.alias(c) for v, c in zip(now, values)])

    firsts = turns.groupBy(*keys, "_block").agg(F.min("valid_from").alias("_first"))
    firsts = firsts.select(*keys, "_block", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block")).alias("_next"))
    following = F.lead("valid_from").over(Window.partitionBy(*keys, "_block").orderBy("valid_from"))
    periods = turns.join(firsts, [*keys, "_block"]).withColumn("valid_to", F.coalesce(following, "_next"))
    return periods.where("_there").select(*keys, "valid_from", "valid_to", *values)
