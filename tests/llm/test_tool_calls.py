"""Linked tool calls. All chat turns here are made up for the test."""

from __future__ import annotations

import json

from larder.llm.tool_calls import linked_chats

TOOLS = [("weather", {"city": "string", "days": "integer"}, ["city"]), ("add", {"a": "number", "b": "number"}, ["a", "b"])]


def call(id_, name="weather", needs=(), **arguments):
    return {"id": id_, "name": name, "arguments": arguments, "needs": list(needs)}


def chat(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, id string")
    tools = spark.createDataFrame(TOOLS, "name string, parameters map<string,string>, required array<string>")
    return linked_chats(turns, tools).orderBy("conv_id", "place").collect()


def test_calls_follow_needs_and_results_follow_calls(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", json.dumps({"calls": [call("c", "add", ["b"], b=1.5, a=1), call("a", city="Ulm")]})),
        (1, 2, "tool", '{"result": {"z": 1, "b": [1, 2]}, "id": "a"}'),
        (1, 3, "tool", '{"id": "c", "result": 3}'),
        (1, 4, "assistant", json.dumps({"calls": [call("b", needs=["a"], days=2, city="Köln")]})),
        (1, 5, "tool", '{"id": "b", "result": null}'),
        (1, 6, "assistant", "done"),
    ]
    out = chat(spark, rows + rows[:2])
    assert [json.loads(r.json).get("id") or json.loads(r.json)["content"] for r in out] == ["hi", "a", "a", "b", "b", "c", "c", "done"]
    assert [r.problem for r in out] == [None] * 8
    assert out[2].json == '{"id":"a","result":{"b":[1,2],"z":1}}'
    assert json.loads(out[5].json)["arguments"] == '{"a":1,"b":1.5}'


def test_problems_and_odd_rows(spark):
    bad = [
        call(None, city="x"), call("r", city="x"), call("r", city="y"), call("t", "none"), call("m", days=1), call("u", city="x", zip=1),
        call("k", city=5), call("l1", needs=["l2"], city="x"), call("l2", needs=["l1"], city="x"), call("q", needs=["?"], city="x"), call("n", city="x"),
    ]
    rows = [(2, 1, "assistant", json.dumps({"calls": bad})), (2, 2, "tool", '{"id": "r", "result": 1}'), (2, 3, "tool", '{"id": "r", "result": 2}'), (2, 4, "tool", '{"id": "zz"}')]
    rows += [(None, None, None, None), (3, None, "assistant", "{broken"), (3, 1, "tool", "[1]"), (3, 2, "assistant", '{"calls": 5}'), (3, 3, "assistant", "x" * 100_000)]
    out = chat(spark, rows)
    found = sorted((r.problem for r in out if r.problem))
    assert found == sorted(
        ["no id", "repeated id", "unknown tool", "missing argument", "unknown argument", "wrong kind", "unmet need", "unmet need", "unmet need", "no result", "repeated result", "no call"]
    )
    assert len(out) == len(bad) + 3 + 5
    assert chat(spark, []) == []
