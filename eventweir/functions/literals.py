"""Helpers for building Spark SQL literals and lookups from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence


def quoted(text: str) -> str:
    """Quote `text` as a SQL string literal, protecting it from Spark's unescaping and variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_one_of(text: str, choices: Iterable[str]) -> str:
    """Check whether `text` is in `choices`; false if `choices` is empty."""
    in_list = ", ".join(map(quoted, choices))
    return f"{text} IN ({in_list})" if in_list else "false"


def constant(value: object, data_type: str) -> str:
    """Encode a nested value as a single constant, avoiding a large expression tree for long lists."""
    return f"from_json({quoted(json.dumps(value))}, {quoted(data_type)})"


def count_below(value: str, sorted_values: Sequence, element_type: str) -> str:
    """Count the elements less than `value` by binary search. `sorted_values` must be in ascending order."""
    strides = ", ".join(
        str(1 << bit)
        for bit in reversed(range(max(len(sorted_values), 1).bit_length()))
    )
    elements = constant(sorted_values, f"array<{element_type}>")
    return f"""transform(array({value}), sought -> aggregate(array({strides}), 0,
        (below, stride) -> IF(get({elements}, below + stride - 1) < sought, below + stride, below)))[0]"""
