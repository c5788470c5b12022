"""Linking of tool calls; the conversations are made up for these tests."""

import json

from bloomline.llm.tool_calls import link_tool_calls

SCHEMAS = {"find": {"required": ["q"], "additionalProperties": False,
                    "properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "in": {"enum": ["a", "b"]}}}}


def call(i, arguments, name="find"):
    return {"id": i, "name": name, "arguments": arguments}


def message(*calls):
    return json.dumps({"tool_calls": calls}, ensure_ascii=False)


def test_links_orders_and_validates(spark):
    answer = lambda i, text: json.dumps({"tool_call_id": i, "content": text})
    rows = [
        (1, 0, "user", "hello {"), (1, 1, "assistant", message(call("b", {"q": "$a"}), call("a", {"q": "Été", "n": 2}))),
        (1, 2, "tool", answer("a", "one")), (1, 3, "tool", answer("b", "two")), (1, 4, "tool", answer("a", "later")),
        (1, 5, "assistant", message(call("c", {"q": "$b", "n": True}), call("a", {"q": "again"}))),
        (2, 1, "assistant", message(call("a", {"q": "x"}), call("x", {"q": "$y"}), call("y", {"q": "$x"}), call("z", {"q": "$none"}))),
        (2, 2, "assistant", message(call("u", {}, "other"), call("v", {"n": 1, "in": "c", "k": 0}), call(None, {}))),
        (2, 3, "assistant", '{"tool_calls": [{"id": "w", "name": "find", "arguments": "{\\"q\\": "}]}'),
        (2, 4, "assistant", "{broken"), (2, 5, "tool", "{}"), (None, 1, "assistant", message(call("a", {}))), (3, 0, None, None),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, level int").repartition(3)
    got = {(r.conv_id, r.turn, r.id): r for r in link_tool_calls(df, SCHEMAS).collect()}
    assert {k: (r.level, r.status) for k, r in got.items()} == {
        (1, 1, "a"): (0, "ok"), (1, 1, "b"): (1, "ok"), (1, 5, "c"): (2, "invalid_arguments"), (1, 5, "a"): (0, "ok"),
        (2, 1, "a"): (0, "no_result"), (2, 1, "x"): (None, "unordered"), (2, 1, "y"): (None, "unordered"),
        (2, 1, "z"): (None, "unordered"), (2, 2, "u"): (0, "invalid_arguments"), (2, 2, "v"): (0, "invalid_arguments"),
        (2, 3, "w"): (0, "invalid_json")}
    assert got[1, 1, "a"].json == '{"arguments":{"n":2,"q":"Été"},"id":"a","name":"find","result":"one"}'
    assert got[1, 5, "c"].errors == ["n is not of type integer"]
    assert got[2, 2, "v"].errors == ["missing q", "in is not an allowed value", "unknown k"]
    assert link_tool_calls(df.limit(0), SCHEMAS).count() == 0


def test_odd_json_and_schema_types(spark):
    schemas = {"find": {"properties": {"q": {"type": ["string", "null"]}, "n": {"type": "null"}, "k": {"type": "integer"}}}}
    texts = ['{"q": "\\ud800"}', '{"q": null, "n": null, "k": 2.0}', '{"q": 1, "n": 0, "k": true}', '{"k": NaN}', '{"k": 1e999}',
             '{"q": ' + "[" * 100_000 + "]" * 100_000 + "}"]
    rows = [(1, i, "assistant", '{"tool_calls": [{"id": "c%d", "name": "find", "arguments": %s}]}' % (i, json.dumps(t))) for i, t in enumerate(texts)]
    got = {r.turn: r for r in link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), schemas).collect()}
    assert [got[i].status for i in range(6)] == ["no_result", "no_result", "invalid_arguments", "invalid_json", "invalid_json", "invalid_json"]
    assert json.loads(got[0].json)["arguments"] == {"q": "\ud800"} and all(json.loads(r.json) for r in got.values())
    assert got[2].errors == ["k is not of type integer", "n is not of type null", "q is not of type string or null"]
