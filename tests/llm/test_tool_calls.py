"""All conversations in these tests are synthetic."""

from __future__ import annotations

import json
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from assetlife.llm.json_values import canonical, check_schema, parse, iter_violations
from assetlife.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    build_conversation_records,
    topological_sort,
    link_tool_calls,
)
from tests.helpers import assert_same_rows, table, collect_column
from tests.llm.corpora import add_conflicting_columns

MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, "
    "tool_call_id string"
)
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {"type": "integer", "minimum": 1},
        "units": {"type": "array", "items": {"enum": ["C", 1]}},
        "at": {"anyOf": [{"type": "null"}, {"type": "string", "pattern": "^[0-9]+$"}]},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"weather": WEATHER_TOOL_SCHEMA}


def call(call_id, *depends_on, name="weather", arguments='{"city": "Oslo"}'):
    return call_id, name, arguments, list(depends_on)


def make_tool_call_message(turn, *calls, conv=1):
    return conv, turn, "assistant", None, list(calls), None


def answers(turn, call_id, conv=1):
    return conv, turn, "tool", f"for {call_id}", None, call_id


@given(st.lists(st.sets(st.integers(0, 4), max_size=2), min_size=5, max_size=5))
def test_topological_sort_returns_lexicographically_smallest_order(deps):
    valid_orders = [
        list(order)
        for order in permutations(range(5))
        if all(deps[node] <= set(order[:i]) for i, node in enumerate(order))
    ]
    assert (
        topological_sort(deps) == valid_orders[0]
        if valid_orders
        else len(topological_sort(deps)) < 5
    )


def test_canonical_json_normalizes_equivalent_values():
    raw_json = '{ "b": [1.0, 2e1, 0.5, -0.0], "a": "\\u00e9\\n" }'
    assert canonical(parse(raw_json)) == '{"a":"é\\n","b":[1,20,0.5,0]}'


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        pytest.param("[" * 10**5, id="deep"),
    ],
)
def test_parse_rejects_text_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    "arguments, broken",
    [
        ('{"city": "a", "days": 2.0, "units": ["C", 1], "at": null}', []),
        ("[]", ["$ type"]),
        ('{"days": true}', ["$ required", "$.days type"]),
        ('{"city": "", "days": 0}', ["$.city minLength", "$.days minimum"]),
        (
            '{"city": "a", "at": "x", "units": [true]}',
            ["$.at anyOf", "$.units[0] enum"],
        ),
        ('{"city": "a", "more": 1}', ["$.more unexpected"]),
    ],
)
def test_validates_arguments_against_schema(arguments, broken):
    assert list(iter_violations(parse(arguments), WEATHER_TOOL_SCHEMA)) == broken


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


def test_results_follow_their_calls_in_dependency_order(spark):
    rows = [
        answers(0, "late"),
        make_tool_call_message(
            1,
            call("late", "early"),
            call("early", arguments='{"days": 2.0,  "city": "Å"}'),
        ),
        (1, 2, "user", "well?", None, None),
        answers(3, "early"),
        answers(0, "early", conv=2),
    ]
    linked_df = link_tool_calls(table(spark, rows, MESSAGES_SCHEMA), TOOL_SCHEMAS)
    first, second = sorted(build_conversation_records(linked_df).collect())
    assert first.json == (
        '{"conv_id":1,"messages":[{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"city":"Å","days":2},"depends_on":[],"id":"early","name":"weather"},'
        '{"arguments":{"city":"Oslo"},"depends_on":["early"],"id":"late","name":"weather"}]},'
        '{"content":"for early","role":"tool","tool_call_id":"early"},'
        '{"content":"for late","role":"tool","tool_call_id":"late"},'
        '{"content":"well?","role":"user"}],"part":0}'
    )
    assert (first.n_calls, first.n_answered, first.valid) == (2, 2, True)
    assert second.problems == ["orphan_result early"]


def test_reports_all_validation_errors_without_dropping_messages(spark):
    call_without_id = call(None, arguments=None)
    cases = [
        (make_tool_call_message(0, call("a", name="other")), ["unknown_tool a"]),
        (answers(1, "a"), []),
        (answers(2, "a"), ["duplicate_result a"]),
        (make_tool_call_message(3, call("a")), ["duplicate_call a"]),
        (
            make_tool_call_message(4, call("b", "a", arguments="{")),
            ["malformed_arguments b", "unanswered_call b"],
        ),
        (
            make_tool_call_message(5, call_without_id, None),
            ["invalid_arguments None $ required", "missing_id"],
        ),
        (
            make_tool_call_message(6, call("c", "d")),
            ["unanswered_call c", "unmet_dependency d"],
        ),
        (
            make_tool_call_message(7, call("d", "d")),
            ["dependency_cycle d", "unanswered_call d"],
        ),
        (answers(8, None), ["missing_id"]),
    ]
    linked_df = link_tool_calls(
        table(spark, [row for row, _ in cases], MESSAGES_SCHEMA), TOOL_SCHEMAS
    )
    assert collect_column(linked_df, "problems", "position") == [
        problems for _, problems in cases
    ]


def test_splits_large_conversation_into_ordered_parts(spark, as_if_large):
    rows = [make_tool_call_message(3 * n, call(f"c{n}")) for n in range(1500)]
    rows += [answers(9000 - n, f"c{n}") for n in range(1500)]
    linked_df = link_tool_calls(table(spark, rows, MESSAGES_SCHEMA), TOOL_SCHEMAS)
    parts = sorted(build_conversation_records(linked_df, max_messages=700).collect())
    messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert [part.n_messages for part in parts] == [700, 700, 700, 700, 200]
    assert [m["tool_call_id"] for m in messages[1::2]] == [f"c{n}" for n in range(1500)]
    assert all(
        part.valid and part.json == canonical(parse(part.json)) for part in parts
    )


def test_handles_plain_and_edge_case_messages_conflicting_columns_and_empty_input(
    spark,
):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 0, "user", "x" * 10**6)]
    rows += [(1, None, None, ""), (None, 5, "user", None)]
    df = table(spark, rows, "conv_id long, turn long, role string, text string")
    linked_df = link_tool_calls(
        add_conflicting_columns(df, "message", "json", "rank"), {}
    )
    expected = [(1, 0, None), (1, 1, 0), (1, 2, 0), (None, 0, 5)]
    assert_same_rows(linked_df.select("conv_id", "position", "turn"), expected)
    records = [
        json.loads(row.json) for row in build_conversation_records(linked_df).collect()
    ]
    assert {
        "conv_id": None,
        "messages": [{"content": None, "role": "user"}],
        "part": 0,
    } in records
    assert build_conversation_records(link_tool_calls(df.limit(0), {})).collect() == []
