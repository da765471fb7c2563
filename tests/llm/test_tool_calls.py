"""Tests for tool call linking and validation. All chat turns, tools and malformed arguments are synthetic."""

import json
from graphlib import TopologicalSorter
from random import Random

import pytest
from pyspark.sql.functions import col, size

from docgrid.llm.json_schema import parse_json, compile_schema_rules, find_violations
from docgrid.llm.tables import read_table
from docgrid.llm.tool_calls import (
    TOOL_CALL_TYPE,
    link_tool_calls,
    topological_levels,
    build_transcripts,
)
from docgrid.operators import joins
from tests.llm.corpus import create_df, uses_python_workers, with_clashing_columns
from tests.support import assert_same, read_rows, settings

MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls array<{TOOL_CALL_TYPE}>, tool_call_id string"
TOOLS = [("add", '{"required": ["x"]}'), ("free", None), ("broken", "{"), (None, "{}")]
TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "unit": {"enum": ["C", 0, None]},
        "note": {"type": ["boolean", "null"]},
        "days": {
            "maxItems": 2,
            "items": {
                "properties": {"at": {"type": "integer", "minimum": 1, "maximum": 7}}
            },
        },
    },
}


def make_assistant_message(conv_id, turn, *calls: tuple, text=None) -> tuple:
    return conv_id, turn, "assistant", text, list(calls)


def answers(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, messages: list[tuple]):
    tools = create_df(spark, TOOLS, "name string, parameters string")
    return link_tool_calls(
        with_clashing_columns(create_df(spark, messages, MESSAGES_SCHEMA)),
        with_clashing_columns(tools),
    )


def collect_violations(spark, schema: dict, texts) -> dict[str, list[str]]:
    df = create_df(
        spark,
        [(text, json.dumps(schema)) for text in texts],
        "text string, schema string",
    )
    df = df.withColumn("rules", compile_schema_rules(parse_json(col("schema"))))
    return dict(
        df.select(
            "text", find_violations(parse_json(col("text")), col("rules"))
        ).collect()
    )


def test_transcripts_are_canonical_json_in_dependency_order(spark):
    dependent_call = (
        "b",
        "add",
        '{ "y": [1.50, {"é": "\\u0041", "a": null}], "x": 2.0 }',
        ["a", "a"],
    )
    messages = [
        (1, 4, "assistant", "3"),
        answers(1, 2, "b", "3"),
        answers(1, 3, "a", "1"),
        make_assistant_message(
            1, 1, dependent_call, ("a", "free", None, None), text="Let me see."
        ),
        (1, 0, "user", 'Sum "it"\n'),
    ]
    events = run_link_tool_calls(spark, messages)
    lines = [
        r'{"content":"Sum \"it\"\n","role":"user","type":"message"}',
        '{"content":"Let me see.","role":"assistant","type":"message"}',
        '{"arguments":{},"call_id":"a","name":"free","role":"assistant","type":"call"}',
        '{"call_id":"a","content":"1","name":"free","role":"tool","type":"result"}',
        '{"arguments":{"x":2,"y":[1.5,{"a":null,"é":"A"}]},"call_id":"b","depends_on":["a"],"name":"add",'
        '"role":"assistant","type":"call"}',
        '{"call_id":"b","content":"3","name":"add","role":"tool","type":"result"}',
        '{"content":"3","role":"assistant","type":"message"}',
    ]
    assert_same(
        build_transcripts(events, 4),
        [(1, 0, 0, f"[{','.join(lines[:4])}]"), (1, 1, 0, f"[{','.join(lines[4:])}]")],
    )
    assert not uses_python_workers(events)


def test_reports_all_validation_errors_without_dropping_rows(spark):
    calls = [
        (("cut", "add", '{"x": 1} and more', None), ["invalid_json"]),
        (("short", "add", "{}", []), ["$.x: required"]),
        (("who", "nobody", "{}", [None]), ["unknown_tool"]),
        (("bad", "broken", "{}", None), ["invalid_schema"]),
        (
            ("lost", "free", "{}", ["nowhere", "later"]),
            ["unknown_dependency", "later_dependency"],
        ),
    ]
    messages = [
        *[
            make_assistant_message(
                1,
                0,
                ("self", "free", "{}", ["self"]),
                None,
                *(call for call, _ in calls),
            )
        ]
        * 2,
        *(answers(1, 1, call[0]) for call, _ in calls),
        answers(1, 2, "cut", "again"),
        make_assistant_message(
            1,
            3,
            ("later", "free", "{}", ["cut"]),
            ("cut", "free", "{}", None),
            (None, None, None, None),
        ),
        answers(1, None, None),
        answers(None, 0, "cut", "x" * 100_000),
        (None, None, None, None),
    ]
    first_conv_events = [
        *(("call", call[0], problems) for call, problems in calls),
        *(("result", call[0], []) for call, _ in calls),
        ("call", "self", ["missing_result", "dependency_cycle"]),
        ("result", "cut", ["duplicate_result"]),
        ("call", "cut", ["duplicate_id"]),
        ("call", None, ["missing_id", "missing_result", "unknown_tool"]),
        ("call", "later", ["missing_result"]),
        ("result", None, ["orphan_result"]),
    ]
    expected = [
        (1, position, *event) for position, event in enumerate(first_conv_events)
    ]
    expected += [
        (None, 0, "result", "cut", ["orphan_result"]),
        (None, 1, "message", None, []),
    ]
    assert_same(
        run_link_tool_calls(spark, messages).select(
            "conv_id", "position", "kind", "call_id", "problems"
        ),
        expected,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_long_conversation_with_duplicate_call_ids_preserves_all_events(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    messages, expected = [], []
    for turn in range(0, 900, 3):
        messages += [
            make_assistant_message(1, turn, ("a", "free", "{}", ["b"])),
            answers(1, turn + 1, "a"),
            answers(1, turn + 2, "b"),
        ]
        call_problems, result_problems = (
            (["duplicate_id"], ["duplicate_result"]) if turn else ([], [])
        )
        expected += [
            (turn, "free", [*call_problems, "unknown_dependency"]),
            (turn + 1, "free", result_problems),
        ]
        expected += [(turn + 2, None, ["orphan_result", *result_problems])]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same(
            run_link_tool_calls(spark, messages * 2).select(
                "position", "tool", "problems"
            ),
            expected,
        )


def test_topological_levels_match_reference(spark):
    rng, rows, expected = Random(1), [], []
    for _ in range(60):
        call_ids = [f"c{i}" for i in range(rng.randrange(12))]
        graph = {
            call_id: rng.sample(call_ids[:i], rng.randint(0, min(i, 3)))
            for i, call_id in enumerate(call_ids)
        }
        levels = {}
        for call_id in TopologicalSorter(graph).static_order():
            levels[call_id] = 1 + max(map(levels.get, graph[call_id]), default=-1)
        rng.shuffle(call_ids)
        rows.append(([(call_id, None, None, graph[call_id]) for call_id in call_ids],))
        expected.append(([levels[call_id] for call_id in call_ids],))
    assert_same(
        create_df(spark, rows, f"calls array<{TOOL_CALL_TYPE}>").select(
            topological_levels(col("calls"))
        ),
        expected,
    )


def test_validates_nested_arguments(spark):
    cases = {
        '{"city": "Rio", "unit": null, "note": true, "days": [{"at": 7.0}, {"other": "x"}]}': [],
        "[1]": ["$: type"],
        "null": ["$: type"],
        '{"unit": "0", "size": 1}': [
            "$.city: required",
            "$.size: unexpected",
            "$.unit: enum",
        ],
        '{"city": 12, "note": "true"}': ["$.city: type", "$.note: type"],
        '{"city": "😀"}': ["$.city: minLength"],
        '{"city": "Rio", "days": [{"at": 0}, {"at": 7.5}, {"at": "9"}]}': [
            *("$.days: maxItems", "$.days[0].at: minimum", "$.days[1].at: type"),
            *("$.days[1].at: maximum", "$.days[2].at: type"),
        ],
    }
    assert collect_violations(spark, TOOL_SCHEMA, cases) == cases


def test_resolves_chained_and_recursive_refs(spark):
    tree_schema = {
        "required": ["name"],
        "properties": {"kids": {"items": {"$ref": "#/definitions/a~1b%20c+"}}},
    }
    ref_chain = {f"link{i}": {"$ref": f"#/$defs/link{i + 1}"} for i in range(40)} | {
        "link40": {"type": "string"}
    }
    targets = {
        "tree": "#/definitions/a~1b c+",
        "far": "#/$defs/link0",
        "loop": "#/properties/loop",
        "lost": "#/x",
    }
    properties = {
        name: {"$ref": target} for name, target in (targets | {"again": "#"}).items()
    }
    schema = {
        "$defs": ref_chain,
        "definitions": {"a/b c+": tree_schema},
        "properties": properties,
    }
    nested_json = '{"name": 1, "kids": [' * 30 + "{}" + "]}" * 30
    cases = {
        '{"tree": {"name": 1, "kids": [{"name": 2}]}, "far": "x"}': [],
        f'{{"tree": {nested_json}}}': [f"$.tree{'.kids[0]' * 30}.name: required"],
        '{"again": {"again": {"far": 1}}}': ["$.again.again.far: type"],
        '{"loop": 1, "lost": 1}': ["$.loop: $ref", "$.lost: $ref"],
    }
    assert collect_violations(spark, schema, cases) == cases


def test_validates_const_exclusive_bounds_and_unique_items(spark):
    properties = {
        "mode": {"const": {"a": 1, "b": None}},
        "none": {"const": None},
        "share": {"exclusiveMinimum": 0, "exclusiveMaximum": 1},
        "tags": {"uniqueItems": True},
    }
    cases = {
        '{"mode": {"b": null, "a": 1.0}, "share": 0.5}': [],
        '{"none": null, "tags": [1, "1", [1]]}': [],
        '{"share": "7", "tags": "aa"}': [],
        "{}": ["$: minProperties"],
        '{"share": 0, "tags": [{"a": 1}, {"a": 1.0}]}': [
            "$.share: exclusiveMinimum",
            "$.tags: uniqueItems",
        ],
        '{"mode": {}, "none": 0, "share": 1}': [
            *("$: maxProperties", "$.mode: const"),
            *("$.none: const", "$.share: exclusiveMaximum"),
        ],
    }
    assert (
        collect_violations(
            spark,
            {"minProperties": 1, "maxProperties": 2, "properties": properties},
            cases,
        )
        == cases
    )


def test_validates_combinators_patterns_and_prefix_items(spark):
    properties = {
        "note": {
            "anyOf": [{"type": "string", "pattern": "^[a-z]+$"}, {"type": "null"}]
        },
        "step": {"oneOf": [{"multipleOf": 0.2}, {"multipleOf": 0.3}]},
        "name": {"allOf": [{"minLength": 2}, {"not": {"const": "root"}}]},
        "point": {
            "prefixItems": [{"type": "number"}, {"type": "string"}],
            "items": False,
        },
        "loop": {
            "allOf": [
                {"$ref": "#/properties/loop"},
                {"$ref": "#/properties/loop"},
                {"type": "null"},
            ]
        },
        "malformed": {"pattern": "("},
        "deep": {"pattern": "^(a|bc)*$"},
    }
    cases = {
        '{"note": "abc", "step": 0.9, "name": "ab", "point": [1, "x"], "loop": null, "deep": "abc"}': [],
        '{"note": null, "malformed": 1}': [],
        '{"note": "aB"}': ["$.note: anyOf"],
        '{"step": 0.6}': ["$.step: oneOf"],
        '{"step": 0.7, "name": "a"}': ["$.name: minLength", "$.step: oneOf"],
        '{"name": "root", "loop": 1}': ["$.loop: type", "$.name: not"],
        '{"point": ["x", "y", 3]}': ["$.point[0]: type", "$.point[2]: unexpected"],
        '{"malformed": "("}': ["$.malformed: pattern"],
        json.dumps({"deep": "abc" * 300_000 + "!"}): ["$.deep: pattern"],
    }
    assert collect_violations(spark, {"properties": properties}, cases) == cases


def test_nested_combinators_match_recursive_reference_validator(spark):
    rng = Random(1)
    python_types = {"object": dict, "array": list, "integer": int, "null": type(None)}

    def generate_value(depth: int):
        children = [
            generate_value(depth - 1) for _ in range(rng.randrange(3) if depth else 0)
        ]
        return rng.choice(
            [
                None,
                0,
                1,
                children,
                children,
                dict(zip("ab", children)),
                dict(zip("ba", children)),
            ]
        )

    def generate_schema(depth: int) -> dict:
        if not depth:
            return rng.choice(
                [{"type": rng.choice(list(python_types))}, {"const": rng.randrange(2)}]
            )
        multi_schema_rules = {
            keyword: [generate_schema(rng.randrange(depth)) for _ in range(2)]
            for keyword in ("allOf", "anyOf", "oneOf")
        }
        single_schema_rules = {
            keyword: generate_schema(depth - 1)
            for keyword in ("not", "items", "additionalProperties")
        }
        return dict(
            rng.sample(
                list((multi_schema_rules | single_schema_rules).items()),
                rng.randint(1, 2),
            )
        )

    def is_valid(value, schema: dict) -> bool:
        validators = {
            "type": lambda type_name: isinstance(value, python_types[type_name]),
            "const": lambda constant: value == constant,
            "allOf": lambda branches: all(
                is_valid(value, branch) for branch in branches
            ),
            "anyOf": lambda branches: any(
                is_valid(value, branch) for branch in branches
            ),
            "oneOf": lambda branches: sum(
                is_valid(value, branch) for branch in branches
            )
            == 1,
            "not": lambda branch: not is_valid(value, branch),
            "items": lambda subschema: not isinstance(value, list)
            or all(is_valid(item, subschema) for item in value),
            "additionalProperties": lambda subschema: not isinstance(value, dict)
            or is_valid([*value.values()], {"items": subschema}),
        }
        return all(validators[keyword](rule) for keyword, rule in schema.items())

    cases = [(generate_value(3), generate_schema(4)) for _ in range(500)]
    df = create_df(
        spark,
        [(i, *map(json.dumps, case)) for i, case in enumerate(cases)],
        "i int, v string, s string",
    )
    df = df.withColumn("rules", compile_schema_rules(parse_json(col("s"))))
    expected = [(i, is_valid(*case)) for i, case in enumerate(cases)]
    assert 100 < sum(valid for _, valid in expected) < 400
    assert_same(
        df.select("i", size(find_violations(parse_json(col("v")), col("rules"))) == 0),
        expected,
    )


def test_parse_json_returns_null_for_invalid_input(spark):
    texts = [None, "", "1, 2", "1] x", '{"a": 1, "a": 2}', "{'a': 1}", "[1"]
    df = create_df(spark, [(text,) for text in texts], "text string")
    assert df.filter(parse_json(col("text")).isNotNull()).isEmpty()


def test_conversations_without_tool_calls_preserve_turns(spark, small_data):
    tools = create_df(spark, [], "name string, parameters string")
    events = link_tool_calls(
        read_table(spark, small_data, "conversations"), tools
    ).orderBy("conv_id", "position")
    turns = sorted(
        read_rows(small_data, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    expected = [
        {"content": row["text"], "role": row["role"], "type": "message"}
        for row in turns
    ]
    assert [json.loads(event.json) for event in events.collect()] == expected


def test_empty_input_returns_empty_result(spark):
    assert run_link_tool_calls(spark, []).isEmpty()
