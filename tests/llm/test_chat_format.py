"""All chat turns in this module are synthetic test data."""

import json

import pytest

from riskloom.llm import tool_json
from riskloom.llm.chat_format import TOOL_CALLS, format_chats
from riskloom.operators.reshape import create_small_table
from tests.llm.corpora import index_by_id

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "weather": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 1},
            "days": {"type": "integer", "maximum": 7},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
    "clock": True,
}


def call(call_id, tool_name="clock", arguments=None, needs=None):
    return {
        "id": call_id,
        "name": tool_name,
        "arguments": arguments,
        "depends_on": needs,
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", "Checking.", list(calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_chat_log(spark, rows):
    turns_df = create_small_table(
        spark, rows, f"{CHAT_SCHEMA}, tool_calls {TOOL_CALLS}, tool_call_id string"
    )
    return turns_df.selectExpr(
        "*", "1 AS id", "2 AS digest", "3 AS piece", "4 AS json"
    ).repartition(3)


def test_results_follow_their_calls_in_dependency_order_as_canonical_json(spark):
    weather_call = call(
        "b", "weather", '{ "days": 2.0,\n "city": "Z\\u00fcrich" }', ["a"]
    )
    user_turn = 1, 1, "user", "Rain?", None, None
    rows = [
        result(1, 0, "b", "rain"),
        user_turn,
        make_tool_call_turn(1, 2, weather_call, call("a")),
        result(1, 9, "a", "noon"),
    ]
    records = format_chats(make_chat_log(spark, rows * 2), TOOLS).collect()
    assert [row[:-1] for row in records] == [(1, 0, 0, 5, 2, 2, [], True)]
    assert records[0].json == (
        '{"messages":[{"content":"Rain?","role":"user"},'
        '{"content":"Checking.","role":"assistant","tool_calls":[{"arguments":{},"id":"a","name":"clock"}]},'
        '{"content":"noon","role":"tool","tool_call_id":"a"},'
        '{"content":"","role":"assistant","tool_calls":'
        '[{"arguments":{"city":"Zürich","days":2},"id":"b","name":"weather"}]},'
        '{"content":"rain","role":"tool","tool_call_id":"b"}]}'
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = {
        1: ([make_tool_call_turn(1, 0, call("a"))], ["missing_result:a"], 1),
        2: ([result(2, 0, "a")], ["orphan_result:a"], 1),
        3: (
            [
                make_tool_call_turn(3, 0, call("a")),
                result(3, 1, "a"),
                result(3, 2, "a"),
            ],
            ["duplicate_result:a"],
            3,
        ),
        4: (
            [
                make_tool_call_turn(4, 0, call("a"), call("a")),
                make_tool_call_turn(4, 2, call("a")),
                result(4, 1, "a"),
            ],
            ["duplicate_id:a"],
            3,
        ),
        5: (
            [make_tool_call_turn(5, 0, call("a", needs=["a"])), result(5, 1, "a")],
            ["dependency_cycle"],
            2,
        ),
        6: (
            [
                make_tool_call_turn(6, 0, call("a", needs=["z", None])),
                result(6, 1, "a"),
            ],
            ["unmet_dependency:a"],
            2,
        ),
        7: (
            [make_tool_call_turn(7, 0, call("a", "radio", "{")), result(7, 1, "a")],
            ["malformed_arguments:a", "unknown_tool:a"],
            2,
        ),
        8: (
            [make_tool_call_turn(8, 0, call("a", "weather")), result(8, 1, "a")],
            ["invalid_arguments:a:$.city:required"],
            2,
        ),
        9: (
            [make_tool_call_turn(9, 0, call(None), None)],
            ["missing_id", "unknown_tool:None"],
            1,
        ),
    }
    records = index_by_id(
        format_chats(
            make_chat_log(spark, [row for rows, *_ in cases.values() for row in rows]),
            TOOLS,
        ),
        "conv_id",
    )
    for conv_id, (_, problems, n_messages) in cases.items():
        assert (records[conv_id]["problems"], records[conv_id]["n_messages"]) == (
            problems,
            n_messages,
        )


def test_splits_long_conversation_and_resolves_references_across_records(spark):
    rows = [(1, turn, "user", f"turn {turn}", None, None) for turn in range(1, 40)]
    rows += [
        make_tool_call_turn(1, 0, call("a")),
        result(1, 35, "a"),
        make_tool_call_turn(1, 40, call("b", needs=["a"])),
        result(1, 41, "b"),
    ]
    rows += [(1, 15, "user", f"tie {i}", None, None) for i in range(100)]
    records = (
        format_chats(make_chat_log(spark, rows), TOOLS, record_turns=10)
        .orderBy("first_turn", "piece")
        .collect()
    )
    texts = [
        message["content"]
        for record in records
        for message in json.loads(record.json)["messages"]
    ]
    assert all(record.valid and record.n_messages <= 20 for record in records) and len(
        texts
    ) == len(rows)
    assert [
        (record.first_turn, record.piece)
        for record in records
        if record.first_turn != 10
    ] == [
        (0, 0),
        (20, 0),
        (30, 0),
        (30, 1),
        (40, 0),
    ]
    expected_texts = [
        "Checking.",
        "done",
        *(f"turn {turn}" for turn in range(1, 40)),
        "Checking.",
        "done",
    ]
    assert [text for text in texts if not text.startswith("tie")] == expected_texts


def test_handles_plain_logs_with_nulls_ties_long_texts_and_empty_input(spark):
    rows = [
        (1, 0, "assistant", "x" * 200_000),
        (1, 0, "user", ""),
        (1, None, None, None),
        (None, 0, "user", "lost"),
    ]
    (record,) = format_chats(create_small_table(spark, rows, CHAT_SCHEMA), {}).collect()
    messages = [
        (message["role"], len(message["content"]))
        for message in json.loads(record.json)["messages"]
    ]
    assert messages == [
        (None, 0),
        ("user", 0),
        ("assistant", 200_000),
    ] and record.problems == ["unknown_role"]
    assert format_chats(create_small_table(spark, [], CHAT_SCHEMA), {}).count() == 0


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (
            {"city": "", "days": 8, "x": 1},
            TOOLS["weather"],
            ["$.city:minLength", "$.days:maximum", "$.x:unexpected"],
        ),
        ({"city": "Oslo", "days": True}, TOOLS["weather"], ["$.days:type"]),
        (
            [1, 2.5, None, "a"],
            {"items": {"type": ["number", "null"]}, "maxItems": 3},
            ["$:maxItems", "$[3]:type"],
        ),
        (True, {"enum": [1, "true"]}, ["$:enum"]),
        (1, {"enum": [1.0], "minLength": 4}, []),
    ],
)
def test_schema_violations(value, schema, expected):
    assert sorted(tool_json.iter_violations(value, schema)) == expected


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '{"a": 1, "a": 2}', '"\\ud800"', "[" * 70 + "]" * 70, "'a'"],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        tool_json.parse(text)


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        tool_json.check_schema_supported({"properties": {"a": {"oneOf": []}}})
