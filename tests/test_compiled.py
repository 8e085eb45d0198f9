"""Work on documents that has to run in compiled code and once only."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shredline.functions import variant as V
from shredline.operators import documents as D
from shredline.operators import gate as G
from shredline.operators import shred as S
from shredline.operators import tables as T
from shredline.plans.ingest import check_tables
from shredline.session import materialize
from shredline.spec import MappingSpec

SPEC = MappingSpec.from_dict({"tables": [
    {"name": "People", "document_type": "Person", "write_order": 1, "primary_key": "id", "key_columns": ["id"],
     "fields": [{"name": "id", "path": "id", "max_length": 3}, {"name": "age", "path": "age", "type": "BIGINT"}]},
    {"name": "Pets", "document_type": "Person", "write_order": 2, "primary_key": "pets.id", "is_repeated": True, "repeated_path": "pets",
     "key_columns": ["id"], "fields": {"id": "id"}},
]})


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_paths_that_begin_alike_read_their_common_step_once(spark):
    docs = spark.range(3).select(F.parse_json(F.concat(F.lit('{"a": {"b": '), F.col("id"), F.lit(', "c": 2}}'))).alias("doc"))
    found = V.resolve_paths(docs, [("x", "a.b", V.ROOT_FALLBACK, None), ("y", "a.c", V.ROOT_FALLBACK, None)])
    assert _plan(found).count("$['a']") == 1
    assert [(r.x, r.y) for r in found.select(V.as_text(F.col("x")).alias("x"), V.as_text(F.col("y")).alias("y")).collect()] == [("0", "2"), ("1", "2"), ("2", "2")]


def test_candidates_are_compiled(spark):
    bodies = ['{"id": "a", "pets": [{"id": 7}]', '{"id": "b", "pets": []', '{"id": "", "pets": [{"id": "c"}]', '{"id": 0']
    end = ', "document_type": "Person", "created_at": "2026-01-01T00:00:00Z"}'
    messages = spark.createDataFrame([(i, body + end) for i, body in enumerate(bodies)], "seq bigint, value string")
    docs = G.add_candidates(D.prepare_documents(messages, SPEC), SPEC)
    assert "lambda" not in _plan(docs)
    got = {r.seq: [c.entity_name for c in r.candidates] for r in docs.select("seq", "candidates").collect()}
    assert got == {0: ["People_a", "Pets_7"], 1: ["People_b"], 2: ["Pets_c"], 3: []}


def test_validation_is_compiled(spark):
    rows = spark.createDataFrame([(1, "abcd", "x"), (2, None, "5"), (3, "abc", None)], "seq bigint, id string, age string")
    checked = T.validate(rows, SPEC.table("People"))
    assert "lambda" not in _plan(checked)
    assert {r.seq: [tuple(f) for f in r.failures] for r in checked.collect()} == {1: [("id", "length"), ("age", "type")], 2: [("id", "null")], 3: []}


def test_stages_keep_documents_whole(spark):
    docs = materialize(spark.range(3).select(F.parse_json(F.lit('{"a": 1, "b": "x"}')).alias("doc")))
    schema = pq.ParquetFile(docs.inputFiles()[0].removeprefix("file://")).schema
    assert "typed_value" not in str(schema)


def test_tables_of_one_row_a_document_are_checked_in_one_pass(spark):
    spec = MappingSpec.from_dict({"tables": [
        {"name": name, "document_type": "Person", "write_order": i, "primary_key": "id", "key_columns": ["id"],
         "fields": [{"name": "id", "path": "key", "max_length": 3}, {"name": value, "path": value, "type": kind}]}
        for i, (name, value, kind) in enumerate([("People", "age", "BIGINT"), ("Births", "born", "DATE")])]})
    bodies = ['{"key": "abcd", "age": "x", "born": "2026-02-30"}', '{"key": 5, "age": 7.0, "born": " 2026-02-28 "}', '{"key": "c"}']
    docs = spark.createDataFrame(list(enumerate(bodies)), "seq bigint, body string").select(
        "seq", F.parse_json("body").alias("doc"), F.lit("2026-03-01").cast("timestamp").alias("event_ts"))
    checked = check_tables(docs, spec, "Person")
    assert checked["People"].inputFiles() == checked["Births"].inputFiles()
    for t in spec.tables_for("Person"):
        alone = T.validate(S.drop_empty_rows(S.shred_table(docs, t), t), t)
        assert checked[t.name].columns == alone.columns
        assert sorted(map(str, checked[t.name].collect())) == sorted(map(str, alone.collect()))
