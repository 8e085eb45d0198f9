"""Shredding: project nested documents onto flat target rows by the mapping spec.

Each target column is one generated Column expression, so a table's rows come from
a single ``select`` (plus ``posexplode`` for repeated tables). Values are text at
this stage; typing happens in validation, where failures can be named.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shredline.functions import values as X
from shredline.functions import variant as V
from shredline.spec import MappingSpec, TableSpec

ROW_META = ["table_name", "seq", "pos", "event_ts"]
"""Columns every shredded row carries besides the table's own columns."""


def column_value(table: TableSpec, col, v: Column) -> Column:
    """Text value of one target column from its resolved value ``v``.

    ``*_id`` columns are normalised and, when missing, get a surrogate id hashed
    from (table, column, seq, pos); a missing required column takes its default;
    other values are trimmed or rendered as JSON text.
    """
    if not col.mapped:
        return F.lit(None).cast("string")
    if col.is_id:
        return F.coalesce(
            X.normalize_id(v),
            X.surrogate_id(F.lit(table.name), F.lit(col.name), F.col("seq"), F.col("pos")),
        )
    out = X.normalize_value(v)
    if col.required:
        out = X.required_default(out, col.default)
    return out


def shred_table(docs: DataFrame, table: TableSpec, flag_generated: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one table from documents ``(seq, doc, event_ts)``.

    A non-repeated table gives one row per document (``pos`` 0). A repeated table
    gives one row per element of its repeated path: a list gives its elements, a
    lone object is one element, anything else gives none. Element-relative paths
    fall back to the document root for keys the element lacks.
    Output: ``table_name, seq, pos, event_ts`` and the table's columns as text;
    with ``flag_generated``, also ``generated``: the id columns that got a surrogate.
    ``keep`` names columns of ``docs`` that rows take over.
    """
    if table.is_repeated:
        d = V.resolve_paths(docs.select("seq", "doc", "event_ts", *keep),
                            [("_base", table.repeated_path, V.ROOT_FALLBACK, None)])
        d = d.select("seq", "doc", "event_ts", *keep, F.posexplode(V.elements(F.col("_base"))).alias("pos", "_ctx"))
        ctx = "_ctx"
    else:
        d = docs.select("seq", "doc", "event_ts", *keep, F.lit(0).alias("pos"))
        ctx = None
    mapped = [c for c in table.columns if c.mapped]
    d = V.resolve_paths(d, [(f"_c{i}", c.path, V.ROOT_FALLBACK, ctx) for i, c in enumerate(mapped)])
    raw = {c.name: F.col(f"_c{i}") for i, c in enumerate(mapped)}
    cols = [column_value(table, c, raw.get(c.name)).alias(c.name) for c in table.columns]
    extra = []
    if flag_generated:
        gen = [F.when(X.normalize_id(raw[c.name]).isNull(), F.lit(c.name)) for c in mapped if c.is_id]
        arr = F.filter(F.array(*gen), lambda x: x.isNotNull()) if gen else F.array().cast("array<string>")
        extra.append(arr.alias("generated"))
    return d.select(
        F.lit(table.name).alias("table_name"),
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "event_ts",
        *keep,
        *cols,
        *extra,
    )


def shred_flat_tables(docs: DataFrame, tables: list[TableSpec], keep: tuple[str, ...] = ()) -> DataFrame:
    """All non-repeated tables of a document type in one pass: one row per document
    with ``seq, pos, event_ts`` and one struct column per table holding its columns.

    Each distinct path is resolved once however many tables map it (an id such as
    ``customer_id`` feeds most tables), and the documents are read once instead of
    once per table. ``flat_rows`` then gives one table's rows. ``keep`` is as in ``shred_table``.
    """
    flat = [t for t in tables if not t.is_repeated]
    uniq: dict[str, str] = {}
    for t in flat:
        for c in t.mapped_columns:
            uniq.setdefault(c.path, f"_u{len(uniq)}")
    d = docs.select("seq", "doc", "event_ts", *keep, F.lit(0).alias("pos"))
    d = V.resolve_paths(d, [(name, path, V.ROOT_FALLBACK, None) for path, name in uniq.items()])
    # Normalise each distinct value once (id rule and/or value rule) in its own
    # projection; the per-table structs below then only pick, default or generate.
    id_paths = {c.path for t in flat for c in t.mapped_columns if c.is_id}
    value_paths = {c.path for t in flat for c in t.mapped_columns if not c.is_id}
    norm = {}
    for path, name in uniq.items():
        if path in id_paths:
            norm[name + "_id"] = X.normalize_id(F.col(name))
        if path in value_paths:
            norm[name + "_val"] = X.normalize_value(F.col(name))
    d = d.withColumns(norm).drop(*uniq.values())
    structs = []
    for t in flat:
        fields = []
        for c in t.columns:
            if not c.mapped:
                fields.append(F.lit(None).cast("string").alias(c.name))
            elif c.is_id:
                fields.append(F.coalesce(
                    F.col(uniq[c.path] + "_id"),
                    X.surrogate_id(F.lit(t.name), F.lit(c.name), F.col("seq"), F.col("pos")),
                ).alias(c.name))
            else:
                v = F.col(uniq[c.path] + "_val")
                fields.append((X.required_default(v, c.default) if c.required else v).alias(c.name))
        structs.append(F.struct(*fields).alias(t.name))
    return d.select("seq", F.col("pos").cast("int").alias("pos"), "event_ts", *keep, *structs)


def flat_rows(wide: DataFrame, table: TableSpec) -> DataFrame:
    """One table's rows from ``shred_flat_tables``, in the ``shred_table`` layout."""
    return wide.select(F.lit(table.name).alias("table_name"), "seq", "pos", "event_ts", f"`{table.name}`.*")


def drop_empty_rows(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Drops rows whose mapped columns are all NULL (event time does not count)."""
    business = [c.name for c in table.mapped_columns]
    if not business:
        return rows
    return rows.where(F.coalesce(*[F.col(c) for c in business]).isNotNull())


def shred_document_tables(docs: DataFrame, spec: MappingSpec, document_type: str,
                          materialize=None) -> dict[str, DataFrame]:
    """Every enabled table of ``document_type``, in write order: ``{table: rows}``.

    ``docs`` should already be limited to documents of that type, so a document is
    only shredded into its own type's tables.
    """
    tables = spec.tables_for(document_type)
    wide = shred_flat_tables(docs, tables) if any(not t.is_repeated for t in tables) else None
    if wide is not None and materialize is not None:
        wide = materialize(wide)
    out = {}
    for t in tables:
        rows = shred_table(docs, t) if t.is_repeated else flat_rows(wide, t)
        out[t.name] = drop_empty_rows(rows, t)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``seq, table_name, row_count`` over several tables' shredded rows."""
    parts = [
        rows.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("row_count")).select(
            "seq", F.lit(name).alias("table_name"), "row_count"
        )
        for name, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
