"""Mapping spec: which tables a document type feeds, and where each column comes from.

The spec is configuration, not data: a few dozen rows that describe target tables
and their columns. It is loaded once on the driver (from the ``table_map`` and
``column_map`` config tables, or from a plain dict such as a parsed YAML file) and
then turned into Column expressions, so every per-row decision runs inside Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

EVENT_TIME_FIELD = "created_at"
"""Field that carries a document's event time, and where to read it if no field says so."""


def event_time_path(fields: list[tuple[str, str | None]]) -> str:
    """Where a table's documents keep their event time, from its ``(name, path)`` fields: the
    path of ``created_at``, else that of the first field with this text in its name."""
    mapped = [(name, path) for name, path in fields if path is not None]
    exact = [path for name, path in mapped if name == EVENT_TIME_FIELD]
    alike = [path for name, path in mapped if EVENT_TIME_FIELD in name.lower()]
    return [*exact, *alike, EVENT_TIME_FIELD][0]


def array_path(given: str | None, fields: list[tuple[str, str | None]]) -> str | None:
    """The array that gives a repeated table its rows: as given, else the one that the first
    field's path begins with."""
    mapped = [path for _, path in fields if path is not None]
    return given or (mapped[0].removeprefix("$.").split(".")[0] if mapped else None)


@dataclass(frozen=True)
class ColumnSpec:
    """One target column and the rule that fills it."""

    name: str
    ordinal: int
    path: str | None
    data_type: str = "STRING"
    max_length: int | None = None
    is_key: bool = False
    required: bool = False
    default: str | None = None
    references: str | None = None

    @property
    def mapped(self) -> bool:
        return self.path is not None and self.path != ""

    @property
    def is_id(self) -> bool:
        """Columns named ``*_id`` are identifiers: normalised, and generated when missing."""
        return self.name.endswith("_id")


@dataclass(frozen=True)
class TableSpec:
    """One target table: its document type, write order, gate key and columns."""

    name: str
    document_type: str
    write_order: int | None
    gate_key_path: str | None
    is_repeated: bool
    repeated_path: str | None
    enabled: bool
    parent_table: str | None
    key_columns: tuple[str, ...]
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)
    event_time_path: str = EVENT_TIME_FIELD

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def mapped_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.mapped]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def keeps_event_time(self) -> bool:
        """True when the table stores a column named like the event-time field."""
        return EVENT_TIME_FIELD in self.column_names

    @property
    def log_name(self) -> str:
        """Name of the table's append-only change log."""
        return self.name.lower() + "_changes"


def _order_key(t: TableSpec) -> tuple:
    # Tables without a write order are written last.
    return (t.write_order is None, t.write_order if t.write_order is not None else 0)


@dataclass(frozen=True)
class MappingSpec:
    """All target tables of a mapping."""

    tables: tuple[TableSpec, ...]

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    def find(self, name: str) -> TableSpec | None:
        """Table whose name equals ``name`` ignoring case, if any."""
        for t in self.tables:
            if t.name.lower() == name.lower():
                return t
        return None

    @property
    def enabled_tables(self) -> list[TableSpec]:
        return sorted([t for t in self.tables if t.enabled], key=_order_key)

    def tables_for(self, document_type: str) -> list[TableSpec]:
        """Enabled tables of one document type, parents first."""
        return [t for t in self.enabled_tables if t.document_type == document_type]

    @property
    def document_types(self) -> list[str]:
        """Document types that have at least one enabled table."""
        seen: list[str] = []
        for t in self.enabled_tables:
            if t.document_type not in seen:
                seen.append(t.document_type)
        return seen

    @property
    def gating_tables(self) -> list[TableSpec]:
        """Enabled tables that can gate a document, parents first."""
        return [t for t in self.enabled_tables if t.gate_key_path]

    @property
    def event_time_paths(self) -> list[str]:
        """The distinct places where gating tables read a document's event time."""
        return list(dict.fromkeys(t.event_time_path for t in self.gating_tables)) or [EVENT_TIME_FIELD]

    def children(self, name: str) -> list[TableSpec]:
        return [t for t in self.tables if t.parent_table == name]

    def descendants(self, name: str) -> list[TableSpec]:
        """All tables below ``name`` by parent links, nearest first."""
        out: list[TableSpec] = []
        frontier = [name]
        while frontier:
            nxt = []
            for p in frontier:
                for c in self.children(p):
                    if c not in out:
                        out.append(c)
                        nxt.append(c.name)
            frontier = nxt
        return out

    def only(self, document_type: str) -> "MappingSpec":
        return MappingSpec(tuple(t for t in self.tables if t.document_type == document_type))

    # ------------------------------------------------------------------ loaders

    @staticmethod
    def from_tables(table_map: DataFrame, column_map: DataFrame) -> "MappingSpec":
        """Load the spec from its two config tables.

        Rows of ``column_map`` that repeat a (table_name, column_name) pair are copies
        and are read once.
        """
        trows = table_map.collect()
        crows = (
            column_map.dropDuplicates(["table_name", "column_name"])
            .orderBy("table_name", "ordinal", "column_name")
            .collect()
        )
        cols: dict[str, list[ColumnSpec]] = {}
        for r in crows:
            cols.setdefault(r["table_name"], []).append(
                ColumnSpec(
                    name=r["column_name"],
                    ordinal=int(r["ordinal"]),
                    path=r["source_path"],
                    data_type=(r["data_type"] or "STRING").upper(),
                    max_length=r["max_length"],
                    is_key=bool(r["is_key"]),
                    required=bool(r["required"]),
                    default=r["default_value"],
                    references=r["references_column"],
                )
            )
        tables = []
        for r in trows:
            columns = tuple(cols.get(r["table_name"], []))
            fields = [(c.name, c.path) for c in columns]
            tables.append(
                TableSpec(
                    name=r["table_name"],
                    document_type=r["document_type"],
                    write_order=r["write_order"],
                    gate_key_path=r["gate_key_path"],
                    is_repeated=bool(r["is_repeated"]),
                    repeated_path=array_path(r["repeated_path"], fields) if r["is_repeated"] else None,
                    enabled=True if r["enabled"] is None else bool(r["enabled"]),
                    parent_table=r["parent_table"],
                    key_columns=tuple(r["key_columns"]),
                    columns=columns,
                    event_time_path=event_time_path(fields),
                )
            )
        return MappingSpec(tuple(sorted(tables, key=_order_key)))

    @staticmethod
    def from_dict(config: dict) -> "MappingSpec":
        """Load the spec from a dict, e.g. a parsed YAML file.

        ``{"tables": [{"name", "document_type", "write_order", "primary_key",
        "is_repeated", "repeated_path", "enabled", "parent_table", "key_columns",
        "fields"}]}``. ``fields`` is either ``{column: path}`` or a list of
        ``{name, path, type, max_length, key, required, default, references}``.
        Event time and array are found by ``event_time_path`` and ``array_path``. ``primary_key`` is the gate key path (a list of fields means "never gates"). It says
        nothing about the table's own key, which ``key_columns`` or the fields' ``key`` marks
        have to name: without it, distinct rows of one entity would merge.
        """
        tables = []
        for t in config.get("tables", []):
            fields = t.get("fields", {})
            if isinstance(fields, dict):
                fields = [{"name": k, "path": v} for k, v in fields.items()]
            named = [(f["name"], f.get("path")) for f in fields if f.get("name")]
            # created_at only carries the event time; it is not stored unless the table is
            # repeated (then it is the element's own date).
            if not t.get("is_repeated"):
                fields = [f for f in fields if f.get("name") != EVENT_TIME_FIELD]
            gate = t.get("primary_key")
            by_name = {f.get("name"): f.get("path") for f in fields}
            keys = tuple(t.get("key_columns") or [f["name"] for f in fields if f.get("key")])
            if not keys:
                raise ValueError(f"table {t['name']} has no key_columns")
            columns = []
            for i, f in enumerate(fields, start=1):
                if not f.get("name"):
                    continue
                columns.append(
                    ColumnSpec(
                        name=f["name"],
                        ordinal=i,
                        path=f.get("path"),
                        data_type=str(f.get("type", "STRING")).upper(),
                        max_length=f.get("max_length"),
                        is_key=bool(f.get("key", f["name"] in keys)),
                        required=bool(f.get("required", False)),
                        default=f.get("default"),
                        references=f.get("references"),
                    )
                )
            if isinstance(gate, list):
                gate = None
            elif isinstance(gate, str) and gate in by_name:
                gate = by_name[gate]  # a field name stands for that field's path
            tables.append(
                TableSpec(
                    name=t["name"],
                    document_type=t["document_type"],
                    write_order=t.get("write_order"),
                    gate_key_path=gate,
                    is_repeated=bool(t.get("is_repeated", False)),
                    repeated_path=array_path(t.get("repeated_path"), named) if t.get("is_repeated") else None,
                    enabled=bool(t.get("enabled", True)),
                    parent_table=t.get("parent_table"),
                    key_columns=keys,
                    columns=tuple(columns),
                    event_time_path=event_time_path(named),
                )
            )
        return MappingSpec(tuple(sorted(tables, key=_order_key)))


def load_yaml(text: str) -> MappingSpec:
    """The spec from YAML text in the ``from_dict`` shape."""
    import yaml

    return MappingSpec.from_dict(yaml.safe_load(text))


def spark_type(data_type: str) -> str:
    """Spark SQL type name of a spec data type."""
    return {"STRING": "string", "DATE": "date", "DOUBLE": "double", "BIGINT": "bigint",
            "INT64": "bigint", "FLOAT64": "double", "TIMESTAMP": "timestamp",
            "BOOLEAN": "boolean"}.get(data_type.upper(), "string")


def typed_schema(table: TableSpec) -> str:
    """DDL schema of a table's stored rows."""
    return ", ".join(f"`{c.name}` {spark_type(c.data_type)}" for c in table.columns)


def empty_table(spark, table: TableSpec) -> DataFrame:
    """An empty DataFrame with the table's typed schema."""
    return spark.createDataFrame([], typed_schema(table))


def lit_null(data_type: str):
    return F.lit(None).cast(spark_type(data_type))
