"""The freshness gate against a sequential loop over rows built in the test."""

import datetime as dt
import random

from shredline.operators import gate as G
from shredline.spec import MappingSpec


def _ts(h):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)


def _loop(rows, checkpoints):
    state = dict(checkpoints)
    admitted = []
    for seq, entity, ts in sorted(rows):
        if entity not in state or ts > state[entity]:
            state[entity] = ts
            admitted.append(seq)
    return admitted, state


def _frames(spark, rows, checkpoints):
    g = spark.createDataFrame(rows, "seq bigint, entity_name string, event_ts timestamp")
    c = spark.createDataFrame(list(checkpoints.items()), G.CHECKPOINT_SCHEMA)
    return g, c


def test_times_2_1_2_3_admit_first_and_fourth(spark):
    rows = [(1, "e", _ts(2)), (2, "e", _ts(1)), (3, "e", _ts(2)), (4, "e", _ts(3))]
    g, c = _frames(spark, rows, {})
    assert sorted(r.seq for r in G.admit_newer(g, c).collect()) == [1, 4]


def test_newer_only_equals_loop_with_hot_entity_and_small_blocks(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(400):
        entity = "hot" if rnd.random() < 0.4 else f"e{rnd.randrange(20)}"
        rows.append((seq, entity, _ts(rnd.randrange(60))))
    checkpoints = {"hot": _ts(10), "e3": _ts(50)}
    expected, state = _loop(rows, checkpoints)
    g, c = _frames(spark, rows, checkpoints)
    for span in (7, 64, 1 << 20):
        got = sorted(r.seq for r in G.admit_newer(g, c, block_span=span).collect())
        assert got == expected
    adm = G.admit_newer(g, c)
    new = {r.entity_name: r.last_timestamp for r in G.checkpoint_advance(c, adm).collect()}
    assert new == state


def test_fallthrough_equals_sequential_rule(spark):
    spec = MappingSpec.from_dict({"tables": [
        {"name": "A", "document_type": "D", "write_order": 1, "primary_key": "a", "key_columns": ["a"], "fields": {"a": "a"}},
        {"name": "B", "document_type": "D", "write_order": 2, "primary_key": "b", "key_columns": ["b"], "fields": {"b": "b"}},
    ]})
    rnd = random.Random(3)
    cands = []
    for seq in range(200):
        ts = _ts(rnd.randrange(30))
        cands.append((seq, 1, "A", f"A_{rnd.randrange(3)}", ts))
        if rnd.random() < 0.7:
            cands.append((seq, 2, "B", f"B_{rnd.randrange(4)}", ts))
    state = {"A_0": _ts(5)}
    expected = {}
    for seq in sorted({c[0] for c in cands}):
        for _, _, table, entity, ts in sorted(c for c in cands if c[0] == seq):
            if entity not in state or ts > state[entity]:
                state[entity] = ts
                expected[seq] = table
                break
    df = spark.createDataFrame(cands, "seq bigint, rank int, table_name string, entity_name string, event_ts timestamp")
    cp = spark.createDataFrame([("A_0", _ts(5))], G.CHECKPOINT_SCHEMA)
    got = {r.seq: r.admitted_by for r in G.admit_fallthrough(df, cp, spec).collect()}
    assert got == expected


def test_progress_and_empty_state(spark):
    empty = G.empty_checkpoints(spark)
    row = G.checkpoint_progress(empty, 20).first()
    assert (row.entity_count, row.target, row.reached) == (0, 20, False)


def test_yaml_spec_resolves_gate_field_names():
    from shredline.spec import load_yaml

    spec = load_yaml("""
tables:
  - name: P
    document_type: D
    primary_key: pid
    key_columns: [pid]
    write_order: 1
    fields:
      pid: product.id
      created_at: created_at
  - name: F
    document_type: D
    primary_key: pid
    is_repeated: true
    repeated_path: product.features
    key_columns: [pid, fid]
    write_order: 2
    fields:
      pid: product.id
      fid: fid
""")
    p, f = spec.tables_for("D")
    assert p.gate_key_path == "product.id" and p.column_names == ["pid"] and p.key_columns == ("pid",)
    assert f.is_repeated and f.repeated_path == "product.features"


def test_repeated_path_defaults_to_the_first_fields_array():
    table = {"name": "Usage", "document_type": "D", "is_repeated": True, "key_columns": ["day"], "fields": {"day": "usage.day", "id": "customer.id"}}
    paths = [MappingSpec.from_dict({"tables": [t]}).tables[0].repeated_path for t in (table, table | {"repeated_path": "plan.usage"})]
    assert paths == ["usage", "plan.usage"]
