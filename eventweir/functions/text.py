"""Case mapping."""

from __future__ import annotations

from eventweir.functions.literals import quoted

_END_OF_CASED_PLANES = 0x20000
# If a letter uppercases to multiple characters, Unicode's simple mapping uses its single-character title case, if any.
_SIMPLE_UPPER_CASE = {
    letter: capital
    for letter in map(chr, range(_END_OF_CASED_PLANES))
    for capital in (letter.title(), letter.upper())
    if len(capital) == 1 and letter not in (capital, letter.upper())
}


def upper_case(text: str) -> str:
    """Uppercase `text` with a locale-independent, one-to-one mapping. Unlike `upper`, this never adds characters."""
    return f"translate({text}, {quoted(''.join(_SIMPLE_UPPER_CASE))}, {quoted(''.join(_SIMPLE_UPPER_CASE.values()))})"
