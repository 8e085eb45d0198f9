"""Message parsing, control messages and routing on messages built in the test."""

from shredline.operators import documents as D
from shredline.spec import MappingSpec

SPEC = MappingSpec.from_dict({"tables": [
    {"name": "T", "document_type": "Doc", "write_order": 1, "primary_key": "id", "key_columns": ["id"], "fields": {"id": "id"}},
]})


def test_a_message_is_exactly_one_json_value(spark):
    bodies = ['{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1} x', '{"a": 1, "a": 2}', '{"a": [1, {}]}']
    msgs = spark.createDataFrame(list(enumerate(bodies)), "seq bigint, value string")
    assert sorted(r.seq for r in D.parse_documents(msgs).collect()) == [3, 4]


def test_parse_control_and_route(spark):
    bodies = [
        b'  {"document_type": "Doc", "id": " 7 ", "created_at": "2026-01-01T00:00:00Z"}\r\n',
        b'{"done": true}',
        b'{"done":true}',
        b'{"document_type": "Doc", "id": 1',
        b'[1, 2]',
        b'\xff\xfe{}',
        b'',
        b'{"document_type": "doc", "id": 3}',
        b'{"document_type": "Doc", "id": 9, "created_at": "2026-01-01T00:00:00"}',
    ]
    msgs = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq bigint, value binary")
    kinds = [r.kind for r in D.split_control_messages(msgs).orderBy("seq").collect()]
    assert kinds == ["data", "control"] + ["data"] * 7
    prepared = {r.seq: r.stage for r in D.prepare_documents(msgs, SPEC).collect()}
    assert prepared == {0: None, 1: "control", 2: "route", 3: "parse", 4: "parse", 5: "parse", 6: "parse",
                        7: "route", 8: "time"}
    routed = {r.seq: r.primary_id for r in D.route_document_type(D.parse_documents(msgs), SPEC).collect()}
    assert routed == {0: " 7 ", 8: "9"}
