"""Account-like histories against a replay of one change after the other."""

import datetime as dt
import random

from shredline.operators import cdc
from shredline.spec import MappingSpec

TABLE = MappingSpec.from_dict({"tables": [{"name": "T", "document_type": "D", "key_columns": ["k"], "fields": {"k": "k", "a": "a", "b": "b"}}]}).table("T")
SCHEMA = "k string, a string, b string, record_timestamp timestamp, mod_type string, record_id bigint, mod_index int"


def replayed(rows):
    """Periods from the state after each commit time."""
    state, history = {}, []
    times = sorted({r[3] for r in rows})
    for now in times:
        before = dict(state)
        for k, a, b, at, kind, _, _ in sorted((r for r in rows if r[3] == now), key=lambda r: r[5:]):
            if k is None:
                continue
            if kind == "DELETE":
                state.pop(k, None)
            else:
                old = state.get(k, (None, None))
                state[k] = (a if a is not None else old[0], b if b is not None else old[1])
        for k in before.keys() | state.keys():
            if before.get(k) != state.get(k):
                if k in before:
                    last = next(h for h in reversed(history) if h[0] == k)
                    last[2] = now
                if k in state:
                    history.append([k, now, None, *state[k]])
    return sorted(map(tuple, history), key=repr)


def test_history_equals_a_replay(spark):
    draw = random.Random(3)
    rows = []
    for i in range(600):
        at = dt.datetime(2026, 1, 1) + dt.timedelta(hours=draw.randrange(200))
        kind = draw.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        value = lambda: draw.choice([None, "x", "X", "x "]) if kind != "DELETE" else None
        rows.append((draw.choice(["hot"] * 5 + ["p", "q", "r", None]), value(), value(), at, kind, i // 2, i % 2))
    log = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for block in (3600, 40000, 10 ** 9):
        history = cdc.state_history(log, TABLE, block)
        assert sorted(map(tuple, history.collect()), key=repr) == replayed(rows)
    open_periods = history.where("valid_to is null").select("k", "a", "b")
    assert sorted(open_periods.collect(), key=repr) == sorted(cdc.replay_log(log, TABLE).select("k", "a", "b").collect(), key=repr)
    assert cdc.state_history(log.limit(0), TABLE).collect() == []
