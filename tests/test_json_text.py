"""Tests for the JSON text functions, using Python's parser as the reference. Malformed inputs are synthetic."""

import json
import time
from random import Random

from eventweir.functions import json_text
from eventweir.operators.relational import with_json_members
from tests.support import evaluate, create_df, collect_sorted_rows

HAND_PICKED = [
    '{"a": "x", "b": 1, "c": 1.5, "d": true, "e": null, "f": [1], "g": {"h": 1}, "i": 1e3, "j": "1", "k": ""}',
    ' \n{"\\u0061":"\\ud83d\\ude42 \\"quoted\\" \\\\"}\t',
    '{"a": 1, "a": "second"}',
    '{"a": "{}", "a": 2, "b": "", "c": null, "d": "null", "e": ":", "f": [":", "x\\":"]}',
    '{"a": {"x": 1, "x": 2}, "b": [{"x": 1, "x": 2}], "c": "7", "d": 7}',
    '{"é": [[{"b": [-0.5e-3, "\\n"]}], []], "\\u0001": [[[[[{}]]]]], ":a": {"c": [1, {"d": null}]}}',
    '{"a": 99999999999999999999, "": 0}',
    '{"a":' + "[" * 100 + "]" * 100 + "}",
    '{"a": { }, "b": "{ }}", "c": {"d": {}}, "ended": true, "broken": "x"}',
    *[
        '1,"ended":true}',
        '{"a": 1},"ended":true}',
        '["a": 1]',
        '{"a" "b": 1}',
        '{,"a": 1}',
        '{"a": 1 "b": 2}',
    ],
    *["{}", "[]", '[{"a": 1, "a": 2}]', "null", '"{}"', "7"],
    *[
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2',
        '{"a": 1},{"b": 2}',
        '{"a": 1}{"b": 2}',
        '{"a": 1, "a": 2}}',
    ],
    *[
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        '{"a": ',
    ],
    *["﻿{}", "", " "],
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}
INVALID_JSON = object()


def mutate_text(text, rng):
    """Randomly delete, replace or insert one character in the text."""
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *'{}[]:,"\\ 0-.e\x01\né'])
        + text[position + rng.randrange(2) :]
    )


TEXTS = HAND_PICKED + [
    mutate_text(text, Random(seed))
    for text in HAND_PICKED
    if "ud83d" not in text
    for seed in range(4 * len(text))
]


def strict_parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID_JSON


def test_valid_json_requires_exactly_one_complete_value(spark):
    results = evaluate(
        spark,
        f"array({json_text.is_valid_json('text')}, {json_text.is_object('text')})",
        TEXTS,
    )
    assert results == [
        [parsed is not INVALID_JSON, isinstance(parsed, dict)]
        for parsed in map(strict_parse, TEXTS)
    ]


def test_members_preserve_types_and_keep_first_value_of_duplicate_key(spark):
    parsed_df = with_json_members(
        create_df(spark, "n INT, text STRING", enumerate([*TEXTS, None])),
        "text",
        "fields",
    )
    members_df = parsed_df.selectExpr(
        "n", f"inline({json_text.distinct_members('fields')}) AS (key, place, member)"
    )
    accessors = (json_text.kind, json_text.as_string, json_text.as_integer)
    expected = {
        (n, key, JSON_TYPES.get(type(value), "null"))
        + (
            value if isinstance(value, str) else None,
            value if type(value) is int and value < 2**63 else None,
        )
        for n, document in enumerate(map(strict_parse, TEXTS))
        if isinstance(document, dict)
        for key, value in document.items()
    }
    object_indices = [
        (n,)
        for n, document in enumerate(map(strict_parse, TEXTS))
        if isinstance(document, dict)
    ]
    assert (
        collect_sorted_rows(parsed_df.where("fields IS NOT NULL"), "n")
        == object_indices
    )
    assert (
        set(
            collect_sorted_rows(
                members_df,
                "n",
                "key",
                *(
                    f"{accessor('member')} AS {accessor.__name__}"
                    for accessor in accessors
                ),
            )
        )
        == expected
    )


def test_member_preserves_whitespace_key_order_and_number_format(spark):
    cases = {
        '{"payload" : {"z": 1.50, "a": [1e3, "}"]} , "x": 1}': '{"z": 1.50, "a": [1e3, "}"]}',
        '{"meta": {"payload": 1}, "note": "payload", "pay\\u006Coad": -0.10}': "-0.10",
        '{"payload": null, "payload": 2}': "null",
        '{"payload": "text", "payload": 2}': '"text"',
        '{"é": 1, "payload": [[[[[[ 1.0, "é" ]]]]]] }': '[[[[[[ 1.0, "é" ]]]]]]',
        '{"Payload": 1}': "",
        '{"payload": {"long": "'
        + 'x\\"' * 200_000
        + '"}}': '{"long": "'
        + 'x\\"' * 200_000
        + '"}',
    }
    parsed_df = with_json_members(
        create_df(spark, "text STRING", zip(cases)), "text", "fields"
    )
    assert (
        dict(
            collect_sorted_rows(
                parsed_df, "text", json_text.member("fields", "'payload'")
            )
        )
        == cases
    )


def test_size_in_bytes_measures_decoded_strings_and_compact_json(spark):
    cases = {
        '"\\u00e9 \\n"': 4,
        '""': 0,
        "null": 4,
        "1.50": 4,
        '[ 1, {"a b" : "é"} ]': 16,
        '[ "\\u00e9" ]': 6,
    }
    assert evaluate(spark, json_text.size_in_bytes("text"), list(cases)) == list(
        cases.values()
    )


def test_replace_string_changes_only_the_target_value(spark):
    nested_json = "[" * 50 + '{"currency":"eur"}' + "]" * 50
    templates = [
        '{"amount_cents": 1000, "currency": @}',
        '{"cart":{"currency":"eur"},  "currency"\n:@,"n":1.50,"currency":"second"}',
        '{"x\\"currency":"a","note":"\\"currency\\":\\"b\\"","kind":"currency","curr\\u0065ncy":@}',
        f'{{"deep":{nested_json},"currency":@}}',
    ]
    replace_expr = json_text.replace_string(
        "text", "currency", json_text.encode_string(r"""'$1 "É" \\'""")
    )
    results = evaluate(
        spark,
        replace_expr,
        [template.replace("@", '"u\\"sd"') for template in templates],
    )
    assert results == [
        template.replace("@", r'"$1 \"É\" \\"') for template in templates
    ]


def test_parsing_handles_deep_nesting_and_long_numbers_and_keys(spark):
    long_key = json.dumps("k" * 60_000)
    values = [
        "9" * 5_000,
        f"{{{long_key}:1}}",
        "[" * 50_000 + "]" * 50_000,
        '{"a":' * 5_000 + "{ }" + "}" * 5_000,
    ]
    texts = [
        f'{{{long_key}: 0, "v": {value}, "deep": {nested_json}}}'
        for value in values
        for nested_json in ("0", "[[[[[]]]]]")
    ]
    extracted_values = evaluate(
        spark, json_text.member(json_text.members("text"), "'v'"), texts
    )
    assert extracted_values == [value for value in values for _ in range(2)]
    malformed_texts = [text.replace(', "deep"', '], "deep"') for text in texts]
    assert (
        evaluate(spark, json_text.is_object("text"), texts + malformed_texts)
        == [True] * 8 + [False] * 8
    )


def test_parse_time_scales_linearly_with_key_count(spark):
    def measure_seconds(num_keys):
        text = json.dumps(
            {"deep": [[[[[[]]]]]], **{f"\u00e9{n}": n for n in range(num_keys)}}
        )
        start_time = time.perf_counter()
        assert evaluate(
            spark,
            f"size({json_text.distinct_members(json_text.members('text'))})",
            [text],
        ) == [num_keys + 1]
        return time.perf_counter() - start_time

    assert measure_seconds(16_000) * 30 > measure_seconds(160_000)
