"""Where a mapping reads event times and arrays, on mappings and messages built in the test."""

from shredline.operators import documents as D
from shredline.operators import gate as G
from shredline.operators import shred as S
from shredline.spec import MappingSpec, load_yaml

TABLE_MAP = ("table_name string, document_type string, write_order int, gate_key_path string, is_repeated boolean, "
             "repeated_path string, enabled boolean, parent_table string, key_columns array<string>")
COLUMN_MAP = ("table_name string, column_name string, ordinal int, source_path string, data_type string, max_length int, "
              "is_key boolean, required boolean, default_value string, references_column string")


def test_paths_from_config_tables(spark):
    tables = [("A", "D", 1, "id", None, "ignored", None, None, ["id"]), ("B", "D", 2, None, True, "", True, None, ["id"]),
              ("C", "D", 3, None, True, "given.list", True, None, ["id"]), ("E", "D", 4, None, True, None, True, None, ["id"]),
              ("F", "D", 5, None, True, None, False, None, ["id"])]
    columns = [("A", "Was_Created_At", 2, "meta.time"), ("A", "id", 1, "id"), ("B", "id", 2, "$.usage.day"), ("B", "empty", 1, None),
               ("B", "my_created_at", 3, "x"), ("B", "created_at", 4, " Y.z"), ("C", "id", 1, "id"), ("C", "created_at", 2, None)]
    spec = MappingSpec.from_tables(spark.createDataFrame(tables, TABLE_MAP), spark.createDataFrame(
        [(t, c, o, p, "STRING", None, False, False, None, None) for t, c, o, p in columns], COLUMN_MAP))
    assert [(t.name, t.event_time_path, t.is_repeated, t.repeated_path) for t in spec.enabled_tables] == [
        ("A", "meta.time", False, None), ("B", " Y.z", True, "usage"), ("C", "created_at", True, "given.list"), ("E", "created_at", True, None)]


SPEC = load_yaml("""
tables:
  - {name: Orders, document_type: Order, write_order: 1, primary_key: id, key_columns: [id], fields: {id: id, created_at: meta.placed}}
  - {name: Lines, document_type: Order, write_order: 2, primary_key: lines.id, key_columns: [id], is_repeated: true,
     fields: {id: $.lines.id, changed_created_at: lines.changed}}
  - {name: Notes, document_type: Note, write_order: 1, primary_key: id, key_columns: [id], fields: {id: id}}
""")


def test_each_table_gates_by_its_own_event_time(spark):
    bodies = [
        '{"document_type": "Order", "id": 1, "meta": {"placed": "2026-01-01T00:00:00Z"}, "lines": [{"id": 5, "changed": "2026-02-01T00:00:00+01:00"}]}',
        '{"document_type": "Order", "id": 2, "created_at": "2026-01-01T00:00:00Z", "lines": [{"id": 6, "changed": "2026-02-01T00:00:00Z"}]}',
        '{"document_type": "Order", "id": 3, "meta": {"placed": "2026-01-01T00:00:00"}, "created_at": "2026-01-01T00:00:00Z"}',
        '{"document_type": "Note", "id": 4, "created_at": "2026-03-01T00:00:00Z", "meta": {"placed": "2026-01-01T00:00:00"}}',
        '{"document_type": "Order", "id": 5}',
    ]
    docs = D.prepare_documents(spark.createDataFrame(list(enumerate(bodies)), "seq bigint, value string"), SPEC)
    assert [r.stage for r in docs.orderBy("seq").collect()] == [None, None, "time", None, None]
    found = G.gate_candidates(G.with_candidates(docs.where("stage is null"), SPEC)).orderBy("seq", "rank").collect()
    assert [(r.seq, r.rank, r.entity_name, r.event_ts.isoformat()) for r in found] == [
        (0, 1, "Orders_1", "2026-01-01T00:00:00"), (0, 2, "Lines_5", "2026-01-31T23:00:00"),
        (1, 1, "Lines_6", "2026-02-01T00:00:00"), (3, 1, "Notes_4", "2026-03-01T00:00:00")]


def test_a_repeated_table_reads_the_array_of_its_first_field(spark):
    assert SPEC.table("Lines").repeated_path == "lines"
    docs = D.prepare_documents(spark.createDataFrame(
        [(1, '{"document_type": "Order", "lines": [{"id": 5}, {"id": 6}]}')], "seq bigint, value string"), SPEC)
    assert S.shred_table(docs, SPEC.table("Lines")).count() == 2
