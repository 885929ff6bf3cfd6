"""Strict, typed and byte-exact access to JSON text.

Spark's JSON functions are too lenient for validation: they ignore trailing content, coerce "7"
to 7, handle duplicate keys inconsistently and reformat numbers. This module accepts only input
that is exactly one well-formed JSON value, and uses the first occurrence of a duplicate key.

The input is split on its keys, then parsed by Spark with each key replaced by its segment index.
This validates the input and identifies the top-level keys. `members` then extracts the raw values
from the segments. Runtime is linear in the input size, and there is no limit on nesting depth or
on the length of keys, strings and numbers.
"""

from __future__ import annotations

from eventweir.functions.literals import let, quoted

# JSON token patterns (RFC 8259), written to avoid backtracking.
_WHITESPACE = r"[ \t\r\n]*+"
_UNESCAPED_CHARS = r'(?>[^"\\\x00-\x1f]*)'
_STRING = (
    rf'"{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS})*+"'
)

_UNLIMITED_PARSER_OPTIONS = ", ".join(
    f"'{limit}', '{2**31 - 1}'"
    for limit in ("maxNestingDepth", "maxNumLen", "maxStringLen")
)
_STRICT_PARSER_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken', {_UNLIMITED_PARSER_OPTIONS})"""
# A control character that cannot appear unescaped in valid JSON.
_SENTINEL = r"\u0001"


def _split_on_keys(text: str) -> str:
    """Split `text` losslessly into segments. Odd indices hold the keys, at any depth, and the final closing brace."""
    last_brace = rf"\}}{_WHITESPACE}\z"
    next_key_pattern = rf'\G((?:(?>[^"}}]+)|(?!{last_brace})\}}|{_STRING}(?!{_WHITESPACE}:))*+)({_STRING}|{last_brace})'
    delimited = (
        f"regexp_replace({text}, r'{next_key_pattern}', '$1{_SENTINEL}$2{_SENTINEL}')"
    )
    return (
        f"IF(contains({text}, '{_SENTINEL}'), NULL, split({delimited}, '{_SENTINEL}'))"
    )


def _parsed(fields_ddl: str, result_expr: str) -> str:
    """Parse `_pieces` with Spark and evaluate `result_expr`; null unless they form exactly one JSON value.

    Each member's value is wrapped in its own object, which the parser validates and skips regardless
    of its contents. All original keys are replaced, so the input cannot spoof the `ended` marker.
    """
    is_first_key = r"endswith(rtrim(' \t\r\n', _pieces[_at - 1]), '{')"
    indexed_key = (
        f"""concat(IF({is_first_key}, '"', '"":0{_SENTINEL},"'), _at, '":{{""')"""
    )
    joined = f"""array_join(transform(_pieces,
        (_piece, _at) -> IF(_at % 2 = 1 AND startswith(_piece, '"'), {indexed_key}, _piece)), '')"""
    balanced = rf"replace(regexp_replace(replace({joined}, '}}', '}}}}'), r'(\{{{_WHITESPACE}\}})\}}', '$1'), '{_SENTINEL}', '}}')"
    wrapped = f"""concat('{{"value":', {balanced}, ',"ended":true}}')"""
    parsed = f"from_json({wrapped}, '{fields_ddl}ended BOOLEAN, broken STRING', {_STRICT_PARSER_OPTIONS})"
    return let(
        "_parsed",
        parsed,
        f"IF(_parsed.ended AND _parsed.broken IS NULL, {result_expr}, NULL)",
    )


def _with_top_level_keys(text: str, result_expr: str) -> str:
    """Evaluate `result_expr` over segments (`_pieces`) and top-level key indices (`_places`); null for non-objects."""
    key_indices = _parsed(
        "value MAP<STRING, STRUCT<unused: INT>>, ",
        "CAST(map_keys(_parsed.value) AS ARRAY<INT>)",
    )
    return let(
        "_pieces",
        _split_on_keys(text),
        let("_places", key_indices, f"IF(_places IS NULL, NULL, {result_expr})"),
    )


def is_valid_json(text: str) -> str:
    """Check whether `text` is exactly one JSON value."""
    return f"({let('_pieces', _split_on_keys(text), _parsed('', 'true'))} IS NOT NULL)"


def is_object(text: str) -> str:
    """Check whether `text` is exactly one JSON object."""
    return rf"({text} RLIKE r'\A{_WHITESPACE}\{{' AND {is_valid_json(text)})"


def members(text: str) -> str:
    """Return an object's top-level members as an array of decoded `key` and raw `value`; null for non-objects."""
    value_segments = "slice(_pieces, _place + 2, coalesce(get(_places, _nth + 1), size(_pieces) - 2) - _place - 1)"
    value = rf"btrim(array_join({value_segments}, ''), ' \t\r\n:,')"
    pair = f"named_struct('key', {as_string('_pieces[_place]')}, 'value', {value})"
    return _with_top_level_keys(text, f"transform(_places, (_place, _nth) -> {pair})")


def member(object_members: str, key: str) -> str:
    """Look up a member's raw JSON value by the SQL expression `key`; '' if the key is missing."""
    return f"coalesce(get({object_members}, int(array_position({object_members}.key, {key})) - 1).value, '')"


def distinct_members(object_members: str) -> str:
    """Deduplicate members by key, returning the `key`, `place` (index) and `value` of each first occurrence."""
    indexed = f"transform({object_members}, (_member, _at) -> struct(_member.key, _at AS place, _member.value))"
    deduplicated = "filter(_sorted, (_member, _at) -> NOT _member.key <=> get(_sorted, _at - 1).key)"
    return let("_sorted", f"sort_array({indexed})", deduplicated)


def kind(value: str) -> str:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'; null for a missing member."""
    return f"""CASE left({value}, 1) WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' WHEN '' THEN NULL ELSE 'number' END"""


def as_string(value: str) -> str:
    """Decode a JSON string; null for any other value."""
    return rf"""CASE WHEN NOT startswith({value}, '"') THEN NULL
        WHEN contains({value}, '\\') THEN from_json(concat('[', {value}, ']'), 'array<string>', map({_UNLIMITED_PARSER_OPTIONS}))[0]
        ELSE substr({value}, 2, length({value}) - 2) END"""


def as_integer(value: str, data_type: str = "BIGINT") -> str:
    """Cast a JSON integer (no fraction or exponent) to `data_type`; null on overflow or for any other value."""
    return f"IF({value} = '', NULL, try_cast({value} AS {data_type}))"


def size_in_bytes(value: str) -> str:
    """Return the byte size of a decoded string, or of any other value as compact JSON. Never exceeds the raw size."""
    non_string_size = rf"octet_length(regexp_replace(_sized, r'{_STRING}|\s', ''))"
    min_encoded_size = let(
        "_decoded", as_string("_string"), f"octet_length({encode_string('_decoded')})"
    )
    strings = f"regexp_extract_all(_sized, r'{_STRING}', 0)"
    compact_size = f"aggregate({strings}, {non_string_size}, (_bytes, _string) -> _bytes + {min_encoded_size})"
    return let(
        "_sized",
        value,
        f"coalesce(octet_length({as_string('_sized')}), {compact_size})",
    )


def encode_string(text: str) -> str:
    """Encode `text` as a JSON string with minimal escaping."""
    return rf"""IF({text} RLIKE r'\A{_UNESCAPED_CHARS}\z', concat('"', {text}, '"'), btrim(to_json(array({text})), '[]'))"""


def replace_string(text: str, key: str, value: str) -> str:
    """Replace the top-level string member `key` with the raw JSON `value`, preserving all other bytes."""
    target_index = f"get(filter(_places, _place -> {as_string('_pieces[_place]')} = {quoted(key)}), 0) + 1"
    replacement = rf"""concat(substring_index(_piece, '"', 1), {value}, regexp_replace(_piece, r'\A[^"]*+{_STRING}', ''))"""
    joined = f"array_join(transform(_pieces, (_piece, _at) -> IF(_at = _target, {replacement}, _piece)), '')"
    return _with_top_level_keys(text, let("_target", target_index, joined))
