"""The tool calls here are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from shiftwise.llm.tool_calls import link_tool_calls


@pytest.fixture(scope="module")
def tools(spark):
    return spark.createDataFrame(
        [("add", [("a", "number", True), ("b", "integer", False)]), ("say", [("text", "string", True), ("loud", "boolean", False)])],
        "name string, parameters array<struct<name: string, type: string, required: boolean>>",
    )


def linked(spark, tools, calls, results):
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        tools,
    ).collect()
    assert len(found) == len(calls)
    return {(r.conv_id, r.turn): r for r in found}


def test_order_follows_references(spark, tools):
    say = lambda turn, call, needs: (1, turn, call, "say", json.dumps({"text": " ".join(f"${{{n}}}" for n in needs)}))
    calls = [
        say(1, "d", ["c", "a"]), say(2, "c", ["b"]), say(3, "b", ["a", "a"]), say(4, "a", ["nobody"]),
        say(5, "x", ["y"]), say(6, "y", ["x"]), say(7, "z", ["x", "a"]), (2, 1, "e", "say", '{"text": "${a}"}'),
    ]
    found = linked(spark, tools, calls, [(1, 9, c[2], "ok") for c in calls])
    assert [found[1, t].step for t in (4, 3, 2, 1)] == [0, 1, 2, 3]
    assert [found[1, t].errors for t in (5, 6, 7)] == [["circular reference"]] * 3
    assert found[1, 1].errors == [] and found[2, 1].step == 0


def test_messages_and_errors(spark, tools):
    calls = [
        (1, 1, "a", "add", '{"b" : 2, "a": 1.5}'), (1, 2, "b", "add", '{"b": "2"}'), (1, 3, "c", "none", "{}"),
        (1, 4, "d", "say", "not json"), (1, 5, None, "say", '{"text": "é\\n", "loud": null}'), (1, 6, "f", "say", None),
        (1, 7, "g", "say", '{"text": "t", "more": {"z": 1, "y": [2, {"q": 1, "p": 2}]}}'), (1, 8, "a", "add", '{"a": 1}'),
        (None, 9, "a", "add", '{"a": 1}'),
    ]
    results = [(1, 3, "a", "second"), (1, 2, "a", "first"), (1, 9, "g", None), (1, 1, "nobody", "lost"), (1, 5, None, "n")]
    found = linked(spark, tools, calls, results)
    assert found[1, 1].message == '{"arguments":{"a":1.5,"b":2},"id":"a","name":"add","result":"first"}'
    assert found[1, 1].errors == [] and found[1, 8].message.endswith('"result":"first"}')
    assert found[1, 2].errors == ["no result", "missing a", "b is no integer"]
    assert found[1, 3].errors == ["unknown tool", "no result"]
    assert found[1, 4].errors == found[1, 6].errors == ["arguments are no object", "no result"]
    assert found[1, 5].errors == ["no result"] and '"id":null' in found[1, 5].message
    assert found[1, 7].errors == ["no result", "unknown more"]
    assert '"more":{"y":[2,{"p":2,"q":1}],"z":1}' in found[1, 7].message
    assert found[None, 9].errors == ["no result"]


def test_no_calls(spark, tools):
    assert linked(spark, tools, [], [(1, 1, "a", "x")]) == {}


def longest_chains(needs):
    """Steps of calls (None if circular) from {call: calls it needs}, by following every chain."""
    def step(call, path):
        if call in path:
            return None
        before = [step(need, [*path, call]) for need in needs[call]]
        return None if None in before else max(before, default=-1) + 1
    return {call: step(call, []) for call in needs}


def test_steps_equal_the_longest_chains(spark, tools):
    rng = random.Random(4)
    calls, wanted = [], {}
    for conv in range(30):
        needs = {i: rng.sample(range(7), rng.choice([0, 0, 1, 2])) for i in range(7)}
        calls += [(conv, i, str(i), "say", json.dumps({"text": "".join(f"${{{n}}}" for n in needs[i])})) for i in needs]
        if any(n >= i for i in needs for n in needs[i]):
            wanted |= {(conv, i): step for i, step in longest_chains(needs).items()}
        else:  # in order as they are
            wanted |= {(conv, i): 0 for i in needs}
    found = linked(spark, tools, calls, [(c[0], 9, c[2], "ok") for c in calls])
    circular = {key for key, r in found.items() if r.errors == ["circular reference"]}
    assert circular == {key for key, step in wanted.items() if step is None}
    assert {key: r.step for key, r in found.items() if key not in circular} == {k: s for k, s in wanted.items() if s is not None}


def test_long_chains_and_clashing_columns(spark, tools):
    chain = [(1, i, str(i), "say", json.dumps({"text": f"${{{i - 1}}}"})) for i in range(300)]
    calls = spark.createDataFrame(chain, "conv_id long, turn long, call_id string, name string, arguments string")
    extra = {name: F.lit(1) for name in ("result", "parameters", "step", "circular", "parsed", "given", "content")}
    results = calls.select("conv_id", "turn", "call_id", F.lit("ok").alias("content")).withColumn("step", F.lit(2))
    found = link_tool_calls(calls.withColumns(extra), results, tools.withColumn("result", F.lit(3))).collect()
    order = [r.turn for r in sorted(found, key=lambda r: (r.step, r.turn))]
    assert order == list(range(300)) and not any(r.errors for r in found)
