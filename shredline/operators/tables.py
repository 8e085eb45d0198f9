"""Keyed-table operators: validation, references, version collapse, partial upsert,
write ordering and cascade deletes.

Merges are aggregations, not joins: stored and incoming rows are unioned and each
column keeps its last non-null value by an ordering struct. ``max_by`` aggregates
partially on the map side, so a key with millions of versions never gathers in one
task, and the stored table needs no separate join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from shredline.functions import values as X
from shredline.session import materialize
from shredline.spec import MappingSpec, TableSpec, spark_type

FAILURE_SCHEMA = "table_name string, seq bigint, pos int, column_name string, failure string"
FAILURES = "array<struct<column_name:string,failure:string>>"
TYPED_PREFIX = "_typed_"


# ---------------------------------------------------------------- validation


def _failure(table: TableSpec, col, t: Column, typed: Column) -> Column | None:
    is_key = col.is_key or col.name in table.key_columns
    conds = []
    if is_key:
        conds.append((t.isNull(), "null"))
    dt = col.data_type.upper()
    if dt != "STRING":
        conds.append((t.isNotNull() & typed.isNull(), "type"))
    elif col.max_length is not None:
        conds.append((F.char_length(t) > F.lit(int(col.max_length)), "length"))
    if not conds:
        return None
    expr = None
    for cond, name in conds:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    failure = F.struct(F.lit(col.name).alias("column_name"), expr.alias("failure"))
    return F.when(expr.isNotNull(), F.array(failure)).otherwise(F.array().cast(FAILURES))


def validate(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Checks shredded text rows against the table's types, keys and lengths.

    Adds ``failures``: ``array<struct<column_name, failure>>`` where failure is
    'null' (key column missing), 'type' (DATE not a real yyyy-MM-dd date, DOUBLE not
    numeric, BIGINT not integral) or 'length' (more characters than allowed).
    Columns are replaced by their typed values.
    """
    checks = [f for f in (_failure(table, c, F.col(c.name), F.col(TYPED_PREFIX + c.name)) for c in table.columns) if f is not None]
    # Joined lists, not one filtered list: what a lambda function filters is not compiled.
    failures = F.concat(*checks) if checks else F.array().cast(FAILURES)
    meta = [c for c in rows.columns if c not in table.column_names]
    typed = {TYPED_PREFIX + c.name: X.convert(F.col(c.name), c.data_type).cast(spark_type(c.data_type)) for c in table.columns}
    return rows.withColumns(typed).select(*meta, *[F.col(TYPED_PREFIX + c).alias(c) for c in table.column_names], failures.alias("failures"))


def validate_flat(wide: DataFrame, tables: list[TableSpec]) -> DataFrame:
    """``validate`` for the tables that ``shred_flat_tables`` puts side by side, in one pass. Each
    table's struct gets typed values and ``failures``, and is NULL where the row is empty."""
    typed = {f"{TYPED_PREFIX}{t.name}_{c.name}": X.convert(F.col(t.name)[c.name], c.data_type).cast(spark_type(c.data_type))
             for t in tables for c in t.columns if c.data_type.upper() != "STRING"}
    checked = []
    for t in tables:
        texts = {c.name: F.col(t.name)[c.name] for c in t.columns}
        values = {name: F.col(key) if (key := f"{TYPED_PREFIX}{t.name}_{name}") in typed else text for name, text in texts.items()}
        checks = [f for c in t.columns if (f := _failure(t, c, texts[c.name], values[c.name])) is not None]
        failures = F.concat(*checks) if checks else F.array().cast(FAILURES)
        row = F.struct(*[v.alias(name) for name, v in values.items()], failures.alias("failures"))
        business = [texts[c.name] for c in t.mapped_columns]
        checked.append((F.when(F.coalesce(*business).isNotNull(), row) if business else row).alias(t.name))
    names = {t.name for t in tables}
    return wide.withColumns(typed).select(*[c for c in wide.columns if c not in names], *checked)


def schema_failures(validated: DataFrame) -> DataFrame:
    """One row per failing column: ``table_name, seq, pos, column_name, failure``."""
    return validated.select(
        "table_name", "seq", "pos", F.explode("failures").alias("f")
    ).select("table_name", "seq", "pos", "f.column_name", "f.failure")


def passing(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("failures") == 0).drop("failures")


# ---------------------------------------------------------------- references


def reference_checks(spec: MappingSpec, table: TableSpec) -> list[tuple[str, list[str], list[str]]]:
    """``(parent_table, child_columns, parent_columns)`` for the parent link and every
    non-cascading column reference of ``table``."""
    out = []
    if table.parent_table:
        parent = spec.table(table.parent_table)
        out.append((parent.name, list(parent.key_columns), list(parent.key_columns)))
    for c in table.columns:
        if c.references:
            ptable, pcol = c.references.split(".", 1)
            out.append((ptable, [c.name], [pcol]))
    return out


def check_references(
    rows: DataFrame, spec: MappingSpec, table: TableSpec, parents: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Splits rows into (valid, orphans). A row is an orphan when a reference whose
    columns are all set finds no matching parent row; a reference with a NULL column
    is exempt. ``parents`` maps table name to its stored rows, or cells where keys are
    referred to; rows may repeat a key."""
    valid = rows
    orphans = None
    for ptable, child_cols, parent_cols in reference_checks(spec, table):
        if ptable not in parents:
            continue
        pkeys = parents[ptable].select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)])
        cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_p{i}") for i, c in enumerate(child_cols)])
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in child_cols])
        exempt = valid.where(any_null)
        checked = valid.where(~any_null)
        ok = checked.join(pkeys, cond, "left_semi")
        bad = checked.join(pkeys, cond, "left_anti")
        valid = exempt.unionByName(ok)
        orphans = bad if orphans is None else orphans.unionByName(bad)
    if orphans is None:
        orphans = rows.limit(0)
    return valid, orphans


# ---------------------------------------------------------------- merge


def _value_columns(table: TableSpec) -> list[str]:
    return [c for c in table.column_names if c not in table.key_columns]


def collapse_versions(rows: DataFrame, table: TableSpec, order: list[str] | None = None,
                      count_as: str | None = None) -> DataFrame:
    """Net effect of applying a key's rows in order as partial upserts: each column
    is its last non-null value by ``order`` (default event time, seq, element
    position); NULL only when every version is NULL."""
    order = order or ["event_ts", "seq", "pos"]
    ordv = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordv)).alias(c) for c in _value_columns(table)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return rows.groupBy(*table.key_columns).agg(*aggs)


def merge_upsert(stored: DataFrame, batch: DataFrame, table: TableSpec) -> DataFrame:
    """Partial upsert of ``batch`` into ``stored`` by table key.

    Within the batch, each column takes its last non-null value by (event time, seq,
    element position); a batch value overwrites the stored one, and a NULL never
    overwrites anything. Keys only in ``stored`` keep their row; an empty batch leaves
    ``stored`` unchanged.
    """
    cols = table.column_names
    s = stored.select(*cols, F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("event_ts"),
                      F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("int").alias("pos"))
    b = batch.select(*cols, F.lit(1).alias("_src"), "event_ts", "seq", "pos")
    merged = collapse_versions(s.unionByName(b), table, order=["_src", "event_ts", "seq", "pos"])
    return merged.select(*cols)


def cells(rows: DataFrame, table: TableSpec, batch: int = -1) -> DataFrame:
    """The table's rows with every value as a cell: the value after what decides whether it
    stays, i.e. batch, event time, seq and element position. NULLs give no cell.

    Cells of one key and column merge by taking the greatest, in any order and any grouping.
    Batches that share a number merge by event time alone, so how the input was cut does not
    matter. Rows without event times (a table from elsewhere) come before all others."""
    order = [F.lit(batch).cast("bigint").alias("batch")]
    order += [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
              for c, kind in (("event_ts", "timestamp"), ("seq", "bigint"), ("pos", "int"))]
    return rows.select(*table.key_columns, *[
        F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value"))).alias(c) for c in _value_columns(table)])


def merge_cells(rows: DataFrame, table: TableSpec) -> DataFrame:
    """One row of cells for each key. Tasks merge what they have before rows are exchanged."""
    values = [F.max(c).alias(c) for c in _value_columns(table)]
    keys = rows.groupBy(*table.key_columns)
    return keys.agg(*values) if values else rows.select(*table.key_columns).distinct()


def current_rows(rows: DataFrame, table: TableSpec) -> DataFrame:
    """The plain table that rows of cells add up to."""
    merged = merge_cells(rows, table)
    return merged.select(*[F.col(c) if c in table.key_columns else F.col(f"{c}.value").alias(c) for c in table.column_names])


def merged_changes(stored: DataFrame, batch: DataFrame, table: TableSpec) -> DataFrame:
    """What merging the cells of ``batch`` into those of ``stored`` changes, one row for each
    changed key: ``mod_type`` INSERT or UPDATE and the new values. One aggregation gives a key's
    old and new row; keys that the batch does not have are not read."""
    keys, values = list(table.key_columns), _value_columns(table)
    touched = stored.join(batch.select(*keys), keys, "left_semi").withColumn("_old", F.lit(True))
    both = touched.unionByName(batch.withColumn("_old", F.lit(False)))
    merged = both.groupBy(*keys).agg(
        F.max("_old").alias("_old"), *[F.max(c).alias(c) for c in values], *[F.max(F.when(F.col("_old"), F.col(c))).alias(f"_old_{c}") for c in values])
    changed = reduce(lambda x, y: x | y, [~F.col(f"{c}.value").eqNullSafe(F.col(f"_old_{c}.value")) for c in values], F.lit(False))
    return merged.where(~F.col("_old") | changed).select(
        *keys, F.when(F.col("_old"), "UPDATE").otherwise("INSERT").alias("mod_type"), *[F.col(f"{c}.value").alias(c) for c in values])


VERSION_PREFIX = "_v_"


def merge_upsert_newer(stored: DataFrame, batch: DataFrame, table: TableSpec) -> DataFrame:
    """Partial upsert that never lets an older document overwrite a newer one.

    The stored table keeps, per value column, the (event time, seq, position) of the
    version that set it (``_v_<column>``), plus ``last_event_ts``. Each column takes
    the latest version by that ordering across stored and incoming rows, so the
    result does not depend on how the input was cut into batches.
    """
    vcols = _value_columns(table)
    keys = list(table.key_columns)
    ordv = F.struct("event_ts", "seq", "pos")
    b = batch.select(
        *keys, *vcols,
        *[F.when(F.col(c).isNotNull(), ordv).alias(VERSION_PREFIX + c) for c in vcols],
        F.col("event_ts").alias("last_event_ts"),
    )
    u = stored.select(*b.columns).unionByName(b)
    aggs = []
    for c in vcols:
        aggs.append(F.max_by(F.col(c), F.col(VERSION_PREFIX + c)).alias(c))
        aggs.append(F.max(F.col(VERSION_PREFIX + c)).alias(VERSION_PREFIX + c))
    aggs.append(F.max("last_event_ts").alias("last_event_ts"))
    return u.groupBy(*keys).agg(*aggs)


def newer_store_schema(table: TableSpec) -> str:
    vcols = _value_columns(table)
    cols = [f"`{c.name}` {spark_type(c.data_type)}" for c in table.columns if c.name in table.key_columns]
    cols += [f"`{c}` {spark_type(table.column(c).data_type)}" for c in vcols]
    cols += [f"`{VERSION_PREFIX}{c}` struct<event_ts:timestamp,seq:bigint,pos:int>" for c in vcols]
    cols.append("last_event_ts timestamp")
    return ", ".join(cols)


# ---------------------------------------------------------------- ordering and grouping


def blocked_row_number(rows: DataFrame, key: str, block: Column, order: list[Column]) -> DataFrame:
    """``row_number`` within ``key`` by ``order``, computed so one hot key is split
    across blocks. ``block`` must be non-decreasing in ``order`` within a key.

    Counts per (key, block) feed a prefix sum over block rows only; the final
    window is partitioned by (key, block).
    """
    r = rows.withColumn("_blk", block)
    counts = r.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    wl = Window.partitionBy(key, "_blk").orderBy(*order)
    out = r.join(counts, [key, "_blk"], "left").withColumn(
        "_rank", (F.col("_off") + F.row_number().over(wl)).cast("bigint")
    )
    return out.drop("_blk", "_off")


def order_mutations(rows: DataFrame, spec: MappingSpec, key: str = "customer_id",
                    time_block_seconds: int = 86400) -> DataFrame:
    """Ranks each key's pending rows for writing: by table write order, then event
    time ascending (missing times first), then seq, then element position.
    Adds ``write_rank``. Rows need ``table_name, seq, pos, event_ts`` and ``key``."""
    orders = {t.name: t.write_order for t in spec.tables}
    wo = F.lit(None).cast("int")
    for name, o in orders.items():
        wo = F.when(F.col("table_name") == name, F.lit(o)).otherwise(wo)
    # Tables without a write order sort last.
    r = rows.withColumn("_wo", F.coalesce(wo, F.lit(2**31 - 1)))
    epoch = F.unix_seconds(F.col("event_ts"))
    tblk = F.coalesce(F.floor(epoch / F.lit(time_block_seconds)), F.lit(-1)).cast("bigint")
    block = F.col("_wo").cast("bigint") * F.lit(1 << 32) + (tblk + F.lit(1))
    order = [F.col("_wo"), F.col("event_ts").asc_nulls_first(), F.col("seq"), F.col("pos")]
    out = blocked_row_number(r, key, block, order)
    return out.withColumnRenamed("_rank", "write_rank").drop("_wo")


def group_by_entity(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Row count per (entity key, table). Partial aggregation keeps hot keys cheap."""
    return rows.groupBy(key, "table_name").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- changes between snapshots


def diff_rows(before: DataFrame, after: DataFrame, table: TableSpec) -> DataFrame:
    """Net change per key between two snapshots: ``mod_type`` INSERT (only after),
    DELETE (only before) or UPDATE (a value differs; NULL equals only NULL).
    Unchanged keys give no row. Value columns hold the after row (NULL for DELETE)."""
    keys = list(table.key_columns)
    vcols = _value_columns(table)
    b = before.select(*keys, *[F.col(c).alias("_b_" + c) for c in vcols], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *vcols, F.lit(True).alias("_in_a"))
    j = b.join(a, keys, "full")
    changed = reduce(lambda x, y: x | y, [~F.col(c).eqNullSafe(F.col("_b_" + c)) for c in vcols], F.lit(False))
    mod = (
        F.when(F.col("_in_a").isNull(), F.lit("DELETE"))
        .when(F.col("_in_b").isNull(), F.lit("INSERT"))
        .when(changed, F.lit("UPDATE"))
    )
    return j.withColumn("mod_type", mod).where(F.col("mod_type").isNotNull()).select(
        *keys, "mod_type", *[F.when(F.col("mod_type") != "DELETE", F.col(c)).alias(c) for c in vcols]
    )


def change_records(diff: DataFrame, table: TableSpec, commit_ts) -> DataFrame:
    """Change records in the feed layout, one mod per changed row:
    ``table_name, mod_type, commit_ts, mods array<struct<keys_json, new_values_json>>``.
    A DELETE carries ``{}`` as new values."""
    keys = list(table.key_columns)
    vcols = _value_columns(table)
    keys_json = F.to_json(F.struct(*[F.col(k) for k in keys]))
    values_json = F.when(F.col("mod_type") == "DELETE", F.lit("{}")).otherwise(
        F.to_json(F.struct(*[F.col(c) for c in keys + vcols]))
    )
    ts = commit_ts if isinstance(commit_ts, Column) else F.lit(commit_ts).cast("timestamp")
    return diff.select(
        F.lit(table.name).alias("table_name"),
        "mod_type",
        ts.alias("commit_ts"),
        F.array(F.struct(keys_json.alias("keys_json"), values_json.alias("new_values_json"))).alias("mods"),
    )


# ---------------------------------------------------------------- cascade delete


def rejected_deletes(tables: dict[str, DataFrame], scope: list[TableSpec], requests: DataFrame, key: str) -> DataFrame:
    """Requests ``key, reason`` that must not be carried out: a row that stays refers (by a
    non-cascading reference) to a row that the request would delete.

    The rows of a rejected request stay as well, and what they refer to has to stay with them.
    So rejections are followed from request to request until no new one is found. Rows meet
    by the values they refer to, never in pairs, however many share one value."""
    links = [(t, c, *c.references.split(".", 1)) for t in scope for c in t.columns if c.references]
    links = [link for link in links if link[0].name in tables and link[2] in tables]
    none = requests.select(key, F.lit(None).cast("string").alias("reason")).limit(0)
    if not links:
        return none
    refers, referred = [], []
    for t, c, parent, column in links:
        name = F.lit(f"{t.name}.{c.name}").alias("link")
        refers.append(tables[t.name].where(F.col(c.name).isNotNull()).select(key, name, F.col(c.name).cast("string").alias("value")))
        referred.append(tables[parent].join(requests, key, "left_semi").where(F.col(column).isNotNull()).select(
            key, name, F.col(column).cast("string").alias("value")))
    refers = reduce(DataFrame.unionByName, refers).distinct()
    doomed = materialize(reduce(DataFrame.unionByName, referred).distinct())
    requested = materialize(refers.join(requests, key, "left_semi"))

    def broken(values: DataFrame) -> DataFrame:
        held = doomed.join(values.select("link", "value").distinct(), ["link", "value"], "left_semi")
        return held.groupBy(key).agg(F.concat(F.lit("referenced by "), F.min("link")).alias("reason"))

    new = materialize(broken(refers.join(requests, key, "left_anti")))
    rejected = new
    while not new.isEmpty():
        new = materialize(broken(requested.join(new, key, "left_semi")).join(rejected, key, "left_anti"))
        rejected = rejected.unionByName(new)
    return rejected


def cascade_delete(
    tables: dict[str, DataFrame], spec: MappingSpec, root: str, deletes: DataFrame, key: str
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Deletes the requested ``key`` values from ``root`` and every table below it.

    Child keys start with the root key, so each descendant is filtered with one
    anti-join on ``key``; no recursion over rows is needed. A request that would leave a row
    pointing at a deleted one is rejected as a whole (see ``rejected_deletes``). Returns
    (remaining tables, deleted rows per table, rejected requests ``key, reason``).
    """
    scope = [spec.table(root)] + spec.descendants(root)
    names = [t.name for t in scope if t.name in tables]
    req = deletes.select(key).where(F.col(key).isNotNull()).distinct()
    rejected = rejected_deletes(tables, scope, req, key)
    effective = req.join(rejected.select(key), key, "left_anti")
    remaining, deleted = {}, {}
    for name, df in tables.items():
        if name in names:
            remaining[name] = df.join(effective, key, "left_anti")
            deleted[name] = df.join(effective, key, "left_semi")
        else:
            remaining[name] = df
    return remaining, deleted, rejected
