import json

from fleetlens.llm import tool_calls as t

# Made-up tool schemas and chat turns for these tests.
TOOLS = [("search", json.dumps({"type": "object", "required": ["query"], "additionalProperties": False, "properties": {
    "query": {"type": "string"}, "limit": {"type": "integer"}, "share": {"type": "number"}, "tags": {"type": "array"},
    "near": {"type": "object"}, "exact": {"type": "boolean"}}})), ("now", '{"type": "object"}'), ("odd", None),
    ("book", json.dumps({"properties": {"seat": {"enum": ["aisle", "window"]}, "row": {"type": "integer", "enum": [1, 2]}},
                         "additionalProperties": {"type": "string"}}))]
SCHEMA = "conv_id long, turn int, role string, text string, tool_calls string, tool_call_id string, row string, step string"


def run(spark, messages):
    rows = [(*m, "x", "x") for m in messages]
    found = t.linked_calls(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(TOOLS, "name string, parameters string"))
    return {(r.conv_id, r.call_id): r for r in found.collect()}


def call(*calls):
    return json.dumps([{"id": i, "name": n, "arguments": a} for i, n, a in calls])


def test_calls_are_linked_ordered_and_written(spark):
    ref = {"$result": "a"}
    got = run(spark, [
        (1, 0, "user", "hello", None, None),
        (1, 1, "assistant", None, call(("c", "search", {"query": {"$result": "b"}}), ("b", "search", {"query": ref}),
                                       ("a", "search", {"query": "é \"x\"\n", "limit": 3})), None),
        (1, 2, "tool", 'first "answer"', None, "a"), (1, 3, "tool", "second", None, "a"), (1, 4, "tool", "stray", None, "zz"),
        (2, 0, "assistant", None, call(("a", "now", {"$result": "b"}), ("b", "now", {"$result": "a"})), None)])
    assert {k: r.step for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): None, (2, "b"): None}
    a = got[1, "a"]
    assert (a.result_turn, a.answers, a.problems) == (2, 2, [])
    want = {"arguments": {"limit": 3, "query": 'é "x"\n'}, "id": "a", "name": "search", "result": 'first "answer"'}
    assert a.json == json.dumps(want, ensure_ascii=False, separators=(",", ":"))
    assert json.loads(got[1, "b"].json)["result"] is None and got[1, "b"].problems == []


def test_arguments_are_checked(spark):
    bad = {"limit": "3", "share": True, "tags": {}, "near": [], "exact": 1, "colour": "red"}
    got = run(spark, [
        (1, 0, "assistant", None, call(("a", "search", bad), ("b", "none", {}), ("c", "now", {}), ("d", "search", "text"),
                                       ("e", "odd", {}), (None, None, None)), None),
        (1, 1, "assistant", None, "not json", None), (1, 2, "assistant", None, "[]", None), (None, None, None, None, None, None),
        (1, 3, "assistant", None, call(("f", "search", {"query": "x", "share": 1, "tags": [1], "near": {"a": 1}, "exact": False}),
                                       ("g", "search", {"query": "x", "share": 1.5})), None)])
    assert got[1, "a"].problems == ["missing query", "type of exact", "type of limit", "type of near", "type of share",
                                    "type of tags", "unknown colour"]
    assert got[1, "b"].problems == ["unknown tool"] and got[1, "c"].problems == []
    assert got[1, "d"].problems == ["arguments are no JSON object"] and got[1, "e"].problems == []
    assert got[1, "f"].problems == [] and got[1, "g"].problems == []
    assert got[1, None].problems == ["unknown tool"]
    assert all(json.loads(r.json) for r in got.values())
    assert run(spark, [(1, 0, "user", "x", None, None)]) == {}


def test_schemas_may_allow_further_arguments_and_list_values(spark):
    got = run(spark, [(1, 0, "assistant", None, call(
        ("a", "book", {"seat": "window", "row": 2, "note": "late"}), ("b", "book", {"seat": "roof", "row": 3}),
        ("c", "book", {"seat": {"$result": "a"}}), ("d", "now", {"zone": "UTC"})), None)])
    assert {k: r.problems for (_, k), r in got.items()} == {
        "a": [], "b": ["value of row", "value of seat"], "c": [], "d": []}
