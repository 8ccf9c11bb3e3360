"""Tests for tool call linking, ordering, validation and serialization on synthetic chat turns."""

from __future__ import annotations

import json
import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cupel.llm.json_values import canonical, parse_json_object, find_schema_violations
from cupel.llm.tool_calls import (
    ORDER,
    link_tool_calls,
    topological_order,
    build_transcripts,
)
from tests.llm.support import with_placeholder_columns, session_without_broadcast
from tests.support import get_executed_plan, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "maximum": 9},
            "minItems": 1,
        },
        "unit": {"type": ["string", "null"], "pattern": "^[a-z]+$"},
        "mode": {"enum": [1, "fast"]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}


def call(call_id: str, *dependencies: str, **overrides) -> str:
    defaults = {
        "name": "add",
        "id": call_id,
        "arguments": {"terms": [1]},
        "depends_on": dependencies,
    }
    return f"<tool_call>{json.dumps(defaults | overrides)}</tool_call>"


def result(call_id: str, content=None) -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def run_link_tool_calls(spark, rows):
    return link_tool_calls(
        create_df(spark, TURNS_SCHEMA, rows), {"add": ADD_TOOL_SCHEMA}
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"terms": [1, 2.0], "unit": null, "mode": 1}', []),
        ('{"terms": [true, 10, 1.5]}', ["[0] type", "[1] maximum", "[2] type"]),
        (
            '{"terms":[],"unit":"M","mode":true}',
            ["$.mode enum", " minItems", "$.unit pattern"],
        ),
        ('{"other": 1}', [" required", "$.other unexpected"]),
    ],
)
def test_schema_validation(arguments, expected):
    violations = find_schema_violations(parse_json_object(arguments), ADD_TOOL_SCHEMA)
    assert [violation.removeprefix("$.terms") for violation in violations] == expected


def test_canonical_form():
    value = parse_json_object('{ "b": [1e2, 0.50], "a": "\\u00e9" }')
    assert canonical(value) == '{"a":"é","b":[100,0.5]}'
    for text in (
        "[]",
        "{",
        '{"a": NaN}',
        '{"a": 1e999}',
        '{"a": "\\ud800"}',
        '{"a":' * 100_000,
    ):
        assert parse_json_object(text) is None


@given(st.lists(st.sets(st.integers(0, 8), max_size=2), max_size=7))
def test_topological_order_always_picks_first_ready_call(dependency_sets):
    scheduled = []
    while ready := [
        call_id
        for call_id, dependencies in enumerate(dependency_sets)
        if call_id not in scheduled
        and all(dep in scheduled or dep >= len(dependency_sets) for dep in dependencies)
    ]:
        scheduled.append(ready[0])
    calls = [
        {"id": call_id, "depends_on": dependencies}
        for call_id, dependencies in enumerate(dependency_sets)
    ]
    assert topological_order(calls) == scheduled


def test_builds_transcript_in_dependency_order(spark):
    rows = [
        (1, 0, "user", "Add é"),
        (
            1,
            1,
            "assistant",
            "Sure. " + call("b", "a", arguments='{"terms": [2.0]}') + call("a"),
        ),
        (1, 2, "tool", result("b", 2)),
        (1, 3, "assistant", "Wait."),
        (1, 4, "tool", result("a", {"y": 1, "x": 0})),
    ]
    [transcript] = build_transcripts(run_link_tool_calls(spark, rows)).collect()
    assert transcript.n_problems == 0
    assert transcript.json == (
        '[{"content":"Add é","role":"user","type":"message"},'
        '{"content":"Sure.","role":"assistant","type":"message"},'
        '{"arguments":{"terms":[1]},"depends_on":[],"id":"a","name":"add","type":"tool_call"},'
        '{"content":{"x":0,"y":1},"id":"a","type":"tool_result"},'
        '{"arguments":{"terms":[2]},"depends_on":["a"],"id":"b","name":"add","type":"tool_call"},'
        '{"content":2,"id":"b","type":"tool_result"},'
        '{"content":"Wait.","role":"assistant","type":"message"}]'
    )


def test_reports_validation_errors_without_dropping_items(spark):
    turns = [
        ("tool", result("early")),
        ("assistant", call("early", name="subtract")),
        ("assistant", call("loop", "loop")),
        ("assistant", call("hasty", "late", arguments={})),
        ("assistant", call("late", "early") + call("late")),
        ("tool", result("late") + result("late") + result("hasty") + result("stray")),
        ("assistant", '<tool_call>{"id": 1}</tool_call>'),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(turns)]
    items = run_link_tool_calls(
        spark, [*rows, (2, 0, "assistant", call("stray"))]
    ).orderBy("conv_id", *ORDER)
    assert [(row.call_id, *row.problems) for row in items.collect()] == [
        ("early", "unknown_tool"),
        ("early", "result_before_call"),
        ("loop", "dependency_cycle", "unanswered"),
        ("hasty", "invalid_argument $.terms required", "missing_dependency"),
        ("hasty",),
        ("late",),
        ("late",),
        ("late", "duplicate_call"),
        ("late", "duplicate_result"),
        ("stray", "orphan_result"),
        (None, "malformed_tool_call"),
        ("stray", "unanswered"),
    ]


def test_splits_long_conversation_into_ordered_parts(spark):
    rng, rows = random.Random(1), []
    for step in range(2000):
        dependencies = [str(rng.randrange(step))] if step else []
        rows.append((1, step, "assistant", call(str(step), *dependencies)))
        rows.append((1, rng.randint(step, 3000), "tool", result(str(step), step)))
    items = run_link_tool_calls(
        session_without_broadcast(spark), rng.sample(rows, len(rows))
    )
    assert "ShuffledHashJoin" in get_executed_plan(items)
    parts = sorted(build_transcripts(items, part_bytes=20_000).collect())
    assert len(parts) > 10 and not any(part.n_problems for part in parts)
    restored = [
        (item["id"], item["type"]) for part in parts for item in json.loads(part.json)
    ]
    assert restored == list(
        product(map(str, range(2000)), ("tool_call", "tool_result"))
    )


def test_edge_case_rows(spark):
    unclosed_tags = "<tool_call>" * 100_000
    rows = [(None, None, "assistant", call("a")), (None, 1, "tool", result("a"))] * 2
    rows += [
        (1, 0, None, None),
        (1, 0, "user", call("b")),
        (1, 1, "assistant", unclosed_tags),
    ]
    turns = with_placeholder_columns(
        create_df(spark, TURNS_SCHEMA, rows), "message", "kind", "json", "link"
    )
    items = (
        link_tool_calls(turns, {"add": ADD_TOOL_SCHEMA})
        .orderBy("conv_id", *ORDER)
        .collect()
    )
    assert [(row.turn, row.step, row.tool, row.problems) for row in items] == [
        (None, 0, "add", []),
        (None, 1, "add", []),
        (0, 0, None, []),
        (0, 0, None, []),
        (1, 0, None, ["malformed_tool_call"]),
    ]
    assert {json.loads(row.json)["content"] for row in items[2:]} == {
        "",
        call("b"),
        unclosed_tags,
    }


def test_empty_input(spark):
    assert build_transcripts(run_link_tool_calls(spark, [])).collect() == []
