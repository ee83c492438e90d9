"""Test tool call linking, ordering, validation and serialization. All chat data is synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import has_python_stage, with_conflicting_columns
from tillscope.llm import chat, json_schema

MESSAGE_SCHEMA = f"""
    conv_id long, turn long, role string, text string, tool_calls {chat.TOOL_CALLS_TYPE}, tool_call_id string
"""
ROUTE_SCHEMA = {
    "type": "object",
    "properties": {
        "stops": {"type": "array", "items": {"type": "object", "required": ["city"]}},
        "days": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["rail", 2]},
        "note": {"type": ["string", "null"]},
    },
    "required": ["days"],
    "additionalProperties": False,
}
EXPECTED_ERRORS = {
    '{"days": 2.0, "mode": 2, "note": null, "stops": [{"city": "Ulm"}]}': [],
    "{}": ["$.days: missing"],
    "[1]": ["$: wrong type"],
    '{"days": "3", "note": 4}': ["$.days: wrong type", "$.note: wrong type"],
    '{"days": 0.5}': ["$.days: wrong type", "$.days: too small"],
    '{"days": 10, "mode": "2"}': ["$.days: too large", "$.mode: not among the choices"],
    '{"days": 1, "x": 0, "stops": [{"city": 1}, {}]}': [
        "$.x: not allowed",
        "$.stops[1].city: missing",
    ],
}


def make_message(conv_id, turn, role, text=None, calls=None):
    return conv_id, turn, role, text, calls, None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def call(call_id, *dependencies, name="any", arguments="{}"):
    return call_id, name, arguments, list(dependencies)


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("route", json.dumps(ROUTE_SCHEMA)),
        ("any", "{}"),
        ("any", "{}"),
        (None, None),
    ]
    return spark.createDataFrame(rows, "name string, parameters string")


@pytest.fixture(scope="module")
def parts(spark, tools):
    noncanonical_json = '{ "stops": [{"z": 1e2, "city": "Köln\\n"}], "days": 2.0 }'
    invalid_calls = [
        call("p", "q"),
        call("q", "p"),
        call("r", "gone", "s", name="nothing", arguments="{oops"),
        call(None, name="route"),
    ]
    rows = [
        *[make_message(1, 0, "user", 'Plan "it"')] * 2,
        result(1, 1, "a", "ok"),
        make_message(
            1,
            2,
            "assistant",
            None,
            [call("a", name="route", arguments=noncanonical_json)],
        ),
        make_message(
            2,
            0,
            "assistant",
            "",
            [call("d", "b", "c"), call("c", "a"), call("b"), call("a")],
        ),
        *[result(2, turn, call_id) for turn, call_id in enumerate("dcab", 1)],
        make_message(2, 9, "assistant", "more", [call("e", "d")]),
        make_message(3, 0, "assistant", None, invalid_calls),
        make_message(3, 1, "assistant", None, [call("s"), call("s")]),
        *[result(3, 2, "s"), result(3, 3, "s"), result(3, 4, "a"), result(3, 5, None)],
        *[make_message(None, None, None), make_message(None, 5, "user", "x" * 500_000)],
        *[make_message(4, turn // 2, "user", str(turn)) for turn in range(1000)],
    ]
    formatted_df = chat.format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA)), tools
    )
    assert not has_python_stage(formatted_df)
    return {(row.conv_id, row.part): row for row in formatted_df.collect()}


def test_arguments_are_validated_at_every_depth(spark):
    df = spark.createDataFrame(
        [(text, json.dumps(ROUTE_SCHEMA)) for text in EXPECTED_ERRORS],
        "text string, rules string",
    )
    df = df.withColumn("schema", json_schema.parse_canonical_json(F.col("rules")))
    value = json_schema.parse_canonical_json(F.col("text"))
    depth = json_schema.nesting_depth(df)
    violations_df = df.select(
        "text", json_schema.find_violations(value, F.col("schema"), depth)
    )
    assert dict(violations_df.collect()) == EXPECTED_ERRORS


def test_json_is_canonical_and_out_of_order_result_follows_its_call(parts):
    arguments = {"days": 2, "stops": [{"city": "Köln\n", "z": 100}]}
    expected = [
        {"type": "message", "role": "user", "content": 'Plan "it"'},
        {"type": "message", "role": "assistant"},
        {"type": "tool_call", "id": "a", "name": "route", "arguments": arguments},
        {"type": "tool_result", "id": "a", "name": "route", "content": "ok"},
    ]
    expected_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert tuple(parts[1, 0]) == (1, 0, 4, 1, 0, expected_json)


def test_calls_are_ordered_after_their_dependency_results(parts):
    events = json.loads(parts[2, 0].json)
    suffixes = {"message": "", "tool_call": "?", "tool_result": "!"}
    order = " ".join(event.get("id", "-") + suffixes[event["type"]] for event in events)
    assert order == "- b? a? b! a! c? c! d? d! - e?"


def test_reports_errors_without_dropping_events(parts):
    assert [
        (event.get("id"), event.get("errors")) for event in json.loads(parts[3, 0].json)
    ] == [
        (None, None),
        (
            "r",
            [
                "later dependency s",
                "malformed arguments",
                "no result",
                "unknown dependency gone",
                "unknown tool",
            ],
        ),
        (None, ["$.days: missing", "no id", "no result"]),
        ("p", ["circular dependency", "no result"]),
        ("q", ["circular dependency", "no result"]),
        (None, None),
        ("s", None),
        ("s", ["repeated id"]),
        ("s", None),
        ("s", ["repeated result"]),
        ("a", ["no call"]),
        (None, ["no call"]),
    ]


def test_handles_nulls_and_very_long_text(parts):
    long_message, null_message = json.loads(parts[None, 0].json)
    assert len(long_message["content"]) == 500_000
    assert null_message == {"errors": ["no role", "no turn"], "type": "message"}


def test_splits_long_conversation_with_tied_turns_into_parts(parts):
    contents = [
        int(event["content"])
        for part in range(4)
        for event in json.loads(parts[4, part].json)
    ]
    assert sorted(contents) == list(range(1000))
    assert [number // 2 for number in contents] == [
        number // 2 for number in range(1000)
    ]


def test_parts_match_linked_events_with_duplicate_rows(spark, tools):
    def make_conversation(conv_id, num_events):
        calls = [call("b", "a", "gone"), call("a")]
        initial_rows = [
            make_message(conv_id, 0, "assistant", "", calls),
            result(conv_id, 1, "a"),
        ]
        return initial_rows + [
            make_message(conv_id, turn, "user", "", []) for turn in range(4, num_events)
        ]

    rows = (
        make_conversation(1, 4) * 2
        + make_conversation(2, 4) * 9
        + make_conversation(3, 8)
        + make_conversation(4, 9)
    )
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    events = sorted(chat.linked_events(messages_df, tools).collect())
    parts = sorted(
        chat.format_conversations(messages_df, tools, part_events=8).collect()
    )
    assert [tuple(part)[:5] for part in parts] == [
        (1, 0, 4, 2, 2),
        (2, 0, 4, 2, 2),
        (3, 0, 8, 2, 2),
        (4, 0, 8, 2, 2),
        (4, 1, 1, 0, 0),
    ]
    assert [
        (event.conv_id, event.position, json.loads(event.json)) for event in events
    ] == [
        (part.conv_id, position, event)
        for part in parts
        for position, event in enumerate(json.loads(part.json), 8 * part.part)
    ]


def test_handles_empty_input_without_tool_columns(spark, tools):
    empty_df = spark.createDataFrame(
        [], "conv_id long, turn long, role string, text string"
    )
    assert chat.format_conversations(empty_df, tools.limit(0)).isEmpty()
