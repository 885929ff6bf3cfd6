"""Detect and redact credentials in text using only Spark expressions.

Regex patterns match well-known credential formats. In addition, a run of characters from one class is
flagged as a secret if any window in it has high Shannon entropy, unless the run matches the allow-list.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventweir.functions.literals import let, quoted
from eventweir.llm.frames import quote_identifier
from eventweir.llm.spans import merge_overlapping_spans, running

# Entropy is fixed-point (millionths of a bit), so the sliding window doesn't accumulate rounding errors.
_UNITS_PER_BIT = 10**6


class Pattern(NamedTuple):
    """A regex rule. The secret is capture `group`, which must end the match and have `min_length` or more characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy rule. A run of `alphabet` is a secret if any `window`-length substring reaches `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)
# High-entropy false positives: UUIDs, numbers, placeholders, alphabets, and concatenated plain words.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[0-9+/_-]+$",
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]*+[/_-][0-9]*+)++$",
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[Pattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column with the `start`, `end` (in code points) and `kind` of every finding in the text.

    Findings are sorted by start offset, then by rule order. Findings of the same kind are leftmost,
    non-overlapping matches; different kinds may overlap. The regexes in `allow_list` suppress only
    entropy findings, never matches of `patterns`. Null or empty text has no findings.

    By default a finding spans only the secret value, as needed for redaction. With `whole_matches`
    it spans the full regex match, such as an assignment including the variable name.
    """
    is_allowed = (
        " OR ".join(f"_value RLIKE {quoted(regex)}" for regex in allow_list) or "false"
    )
    rules = [
        (pattern, f"length(_value) >= {pattern.min_length}") for pattern in patterns
    ]
    for char_class in classes:
        run_pattern = Pattern(
            char_class.kind,
            f"{_regex_char_class(char_class.alphabet)}{{{char_class.window},}}",
        )
        rules.append(
            (
                run_pattern,
                f"IF({is_allowed}, false, {peak_entropy('_value', char_class)} >= {char_class.min_bits})",
            )
        )
    findings = ", ".join(
        _find_matches(pattern, predicate, rank, whole_matches)
        for rank, (pattern, predicate) in enumerate(rules)
    )
    sorted_findings = f"""transform(sort_array(concat({findings})),
        _found -> named_struct('start', _found.start, 'end', _found.end, 'kind', _found.kind))"""
    return docs.withColumn(
        "secrets",
        expr(
            let("_text", f"coalesce({quote_identifier(text_col)}, '')", sorted_findings)
        ),
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", text_col: str = "text"
) -> DataFrame:
    """Replace the `secrets` spans from `find_secrets` with `marker`, merging overlapping spans first.

    Text without findings, including null, is unchanged. Offsets in `secrets` still refer to the original text.
    """
    segment = let(
        "_from",
        "coalesce(get(_spans, _nth - 1).end, 0)",
        "array_join(slice(_characters, _from + 1, coalesce(get(_spans, _nth).start, size(_characters)) - _from), '')",
    )
    joined = f"array_join(transform(sequence(0, size(_spans)), _nth -> {segment}), {quoted(marker)})"
    text = quote_identifier(text_col)
    redacted = let(
        "_characters",
        f"split({text}, '')",
        let("_spans", merge_overlapping_spans("secrets"), joined),
    )
    return docs.withColumn(text_col, expr(f"IF(size(secrets) = 0, {text}, {redacted})"))


def peak_entropy(text_expr: str, char_class: CharacterClass) -> str:
    """Build SQL for the maximum sliding-window entropy, in bits per character, of a run of `char_class` characters.

    A window with character counts c has entropy log(window) - sum(c log c) / window.
    Advancing it by one position changes two counts, so only two terms of the sum need updating.
    """
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(char_class.window + 1)
    ]
    term_deltas = (
        f"array({', '.join(f'{curr - prev}L' for prev, curr in zip(terms, terms[1:]))})"
    )
    symbols = f"transform(split({text_expr}, ''), _character -> instr({quoted(char_class.alphabet)}, _character) - 1)"
    window_updates = f"""transform(_symbols, (_symbol, _at) -> named_struct(
        'enters', _symbol, 'leaves', coalesce(get(_symbols, _at - {char_class.window}), -1), 'full', _at >= {char_class.window - 1}))"""
    sum_delta = f"""IF(_move.enters = _move.leaves, 0L, {term_deltas}[_state.counts[_move.enters]]
        - IF(_move.leaves < 0, 0L, {term_deltas}[_state.counts[_move.leaves] - 1]))"""
    next_state = """named_struct(
        'counts', transform(_state.counts, (_n, _of) -> _n + int(_of = _move.enters) - int(_of = _move.leaves)),
        'total', _sum, 'lowest', IF(_move.full, least(_state.lowest, _sum), _state.lowest))"""
    initial_state = f"named_struct('counts', array_repeat(0, {len(char_class.alphabet)}), 'total', 0L, 'lowest', {terms[-1]}L)"
    step = let("_sum", f"_state.total + {sum_delta}", next_state)
    min_sum = f"aggregate({let('_symbols', symbols, window_updates)}, {initial_state}, (_state, _move) -> {step}).lowest"
    return f"(({terms[-1]}L - {min_sum}) / {char_class.window * _UNITS_PER_BIT}L)"


def _find_matches(
    pattern: Pattern, predicate: str, rank: int, whole_matches: bool
) -> str:
    """Build SQL for matches in `_text` whose `_value` satisfies `predicate`. Offsets come from match and gap lengths."""
    regex = quoted(pattern.regex)
    segment_lengths = f"""zip_with(_matches, split(_text, {regex}),
        (_match, _gap) -> length(_gap) + coalesce(length(_match), 0))"""
    span_text = "_matches[_nth]" if whole_matches else "_value"
    spans = f"""transform(_values, (_value, _nth) -> IF({predicate}, named_struct('start', _ends[_nth] - length({span_text}),
        'rank', {rank}, 'end', _ends[_nth], 'kind', {quoted(pattern.kind)}), NULL))"""
    findings = f"filter({let('_ends', running(segment_lengths), spans)}, _found -> _found IS NOT NULL)"
    matches, values = (
        f"regexp_extract_all(_text, {regex}, {group})" for group in (0, pattern.group)
    )
    return let(
        "_values",
        values,
        f"IF(size(_values) = 0, array(), {let('_matches', matches, findings)})",
    )


def _regex_char_class(alphabet: str) -> str:
    return f"[{re.escape(alphabet)}]"
