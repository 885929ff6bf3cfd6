"""Parsers for numbers with units, as printed by load testing tools and container runtimes."""

from __future__ import annotations

DECIMAL = r"\d++(?:\.\d++)?"

# Milliseconds per unit of time. "ms" precedes "m" so that regex alternations try it first.
DURATION_UNITS_MS = {
    "µs": "0.001",
    "ms": "1",
    "s": "1000",
    "m": "60000",
    "h": "3600000",
}
# Bytes per unit of memory.
MEMORY_UNITS_BYTES = {"B": 1, "KiB": 1024, "MiB": 1024**2, "GiB": 1024**3}

DURATION_PART = f"{DECIMAL}(?:{'|'.join(DURATION_UNITS_MS)})"
MEMORY = f"{DECIMAL}(?:{'|'.join(MEMORY_UNITS_BYTES)})"


def _extract_amount(quantity: str) -> str:
    return f"regexp_extract({quantity}, r'{DECIMAL}', 0)"


def _unit_factor(quantity: str, factors: dict) -> str:
    cases = " ".join(f"WHEN '{unit}' THEN {factor}" for unit, factor in factors.items())
    return f"CASE regexp_replace({quantity}, r'{DECIMAL}', '') {cases} END"


def parse_number_with_suffix(text: str, suffix: str) -> str:
    """Parse an unsigned decimal followed by `suffix`; null for any other input."""
    return rf"try_cast(regexp_extract({text}, r'\A({DECIMAL})\Q{suffix}\E\z', 1) AS DOUBLE)"


def parse_duration_ms(text: str) -> str:
    """Parse a duration such as 812µs or 1m2.5s into milliseconds, as an exact decimal; null if malformed."""
    part_ms = f"try_cast({_extract_amount('part')} AS DECIMAL(26, 12)) * {_unit_factor('part', DURATION_UNITS_MS)}"
    return rf"""IF({text} RLIKE r'\A(?:{DURATION_PART})++\z',
        aggregate(regexp_extract_all({text}, r'{DURATION_PART}', 0), CAST(0 AS DECIMAL(37, 15)),
            (total, part) -> try_cast(total + {part_ms} AS DECIMAL(37, 15))), NULL)"""


def parse_memory_mib(text: str) -> str:
    """Parse a well-formed memory size such as 212.4MiB into MiB."""
    return f"(try_cast({_extract_amount(text)} AS DOUBLE) * {_unit_factor(text, MEMORY_UNITS_BYTES)} / {MEMORY_UNITS_BYTES['MiB']})"
