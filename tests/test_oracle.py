"""Queries that SQL can state, compared with DuckDB over the small tables."""

import duckdb
import pytest

from shredline.plans import documents, inputs


def _duck(small_dir, sql):
    con = duckdb.connect()
    for t in ("change_records", "gate_checkpoints", "customer_messages", "table_map", "column_map"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql,cols", [
    (inputs.load_mapping, inputs.MAPPING_PATHS_SQL, ["table_name", "event_time_path", "is_repeated", "repeated_path"]),
    (documents.split_control_messages, documents.CONTROL_SPLIT_SQL, ["seq", "kind"]),
])
def test_matches_duckdb(spark, small_dir, job, sql, cols):
    got = sorted((tuple(r) for r in job(spark, small_dir).select(*cols).collect()), key=repr)
    rows = _duck(small_dir, f"SELECT {', '.join(cols)} FROM ({sql})")
    assert got == sorted((tuple(r) for r in rows), key=repr)
