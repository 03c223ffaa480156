"""Links made-up tool calls to made-up results."""

import json

from fieldpulse.llm.tool_calls import link_tool_calls, schema_problems

CALLS = "conv_id long, call_id string, after_id string, name string, arguments string, level string"
RESULTS = "conv_id long, call_id string, content string"
TOOLS = {"add": {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"], "additionalProperties": False}}


def test_links_orders_and_validates(spark):
    chain = [(1, f"c{i}", f"c{i - 1}" if i else None, "add", '{ "a": %d }' % i, "") for i in range(40)]
    odd = [
        (2, "x", "y", "add", '{"a": 1}', ""),
        (2, "y", "x", "add", '{"a": 1}', ""),
        (2, "lost", "nowhere", "add", '{"b": "é", "a": true}', ""),
        (2, "bad", None, "other", "{", ""),
        (2, "twice", None, "add", '{"a": 1}', ""),
        (2, "twice", None, "add", '{"a": 1}', ""),
        (2, None, None, "add", None, ""),
    ]
    results = [(1, f"c{i}", f"r{i}") for i in range(40)] + [(2, "alone", None), (None, "c1", "r")]
    found = link_tool_calls(spark.createDataFrame(chain + odd, CALLS), spark.createDataFrame(results, RESULTS), TOOLS).collect()
    first = {r.call_id: r for r in found if r.conv_id == 1}
    assert len(first) == 40 and len(found) == 40 + 8
    for i in range(40):
        row = first[f"c{i}"]
        assert row.level == i and row.problems == []
        assert row.result_message == f'{{"content":"r{i}","role":"tool","tool_call_id":"c{i}"}}'
        assert json.loads(row.call_message)["tool_calls"][0]["function"] == {"name": "add", "arguments": {"a": i}}
    second = {r.call_id: r for r in found if r.conv_id == 2}
    assert second["x"].level is None and "circular" in second["x"].problems
    assert second["lost"].level == 0
    assert second["lost"].problems == ["no result", "arguments.a: not integer", "arguments.b: unknown"]
    assert second["bad"].problems == ["no result", "arguments: not JSON", "unknown tool"]
    assert "repeated identifier" in second["twice"].problems
    assert second["alone"].call_message is None and second["alone"].problems == ["no call"]
    assert "no identifier" in second[None].problems


def test_every_distinct_row_of_a_repeated_identifier_stays(spark):
    calls = [(1, "a", None, "add", '{"a": 1}', ""), (1, "b", None, "add", '{"a": 2}', "")]
    calls += [(1, "b", "a", "add", '{"a": 3}', "")] * 2
    results = [(1, "a", "one"), (1, "a", "two"), (1, "a", "two"), (1, "a", None), (1, "b", "three")]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), TOOLS).collect()

    def told(r):
        call = r.call_message and json.loads(r.call_message)["tool_calls"][0]["function"]["arguments"]["a"]
        return r.call_id, r.level, call, r.result_message and json.loads(r.result_message)["content"]

    assert sorted(map(told, found), key=str) == sorted(
        [("a", 0, 1, "one"), ("a", None, None, "two"), ("a", None, None, None), ("b", 0, 2, "three"), ("b", 1, 3, None)], key=str
    )
    assert all(r.problems == ["repeated identifier"] for r in found)


def test_empty_tables(spark):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), TOOLS).collect() == []


def test_nested_schemas():
    schema = {"type": "array", "items": {"enum": [1, 2]}}
    assert schema_problems([1, 3], schema, "at") == ["at[1]: not allowed"]
    assert schema_problems("text", schema, "at") == ["at: not array"]
