"""Parsers for load test reports, container resource samples and JSON access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.functions import json_text
from eventweir.functions.clock import parse_iso_timestamp
from eventweir.functions.literals import quoted
from eventweir.functions.units import (
    DECIMAL,
    MEMORY,
    parse_duration_ms,
    parse_memory_mib,
    parse_number_with_suffix,
)
from eventweir.operators.relational import compute_once, summarize, with_json_members

# The load report lines to parse, and the statistics to extract from the duration line.
_REPORT_LINES = ("http_reqs", "http_req_failed", "http_req_duration")
_STATISTICS = {
    "avg": "avg",
    "min": "min",
    "med": "med",
    "p90": "p(90)",
    "p95": "p(95)",
    "p99": "p(99)",
    "max": "max",
}

_REPORT_LINE = rf"(?s)\A *+({'|'.join(_REPORT_LINES)})\.++:(.*)"
_RESOURCE_LINE = rf"\A([^ ]++) ({DECIMAL})% ({MEMORY}) / [^ ]++\z"


def parse_reports(lines: DataFrame) -> DataFrame:
    """Parse each report file into one row. If a file has several reports, use the last line for each metric."""
    tokenized = lines.where("kind = 'summary'").selectExpr(
        "file_id",
        "line_no",
        f"regexp_extract(line_text, r'{_REPORT_LINE}', 1) AS name",
        f"array_remove(split(regexp_extract(line_text, r'{_REPORT_LINE}', 2), ' '), '') AS tokens",
    )
    last_lines = (
        f"max_by(tokens, line_no) FILTER (WHERE name = '{name}') AS {name}"
        for name in _REPORT_LINES
    )
    raw_stats = summarize(tokenized, ["file_id"], *last_lines).selectExpr(
        "*",
        *(
            f"{_statistic_expr(f'{label}=')} AS {name}_text"
            for name, label in _STATISTICS.items()
        ),
    )
    parsed = raw_stats.selectExpr(
        "*",
        *(
            f"{parse_duration_ms(f'{name}_text')} AS {name}_exact"
            for name in _STATISTICS
        ),
    )
    return parsed.selectExpr(
        "file_id",
        r"try_cast(regexp_extract(get(http_reqs, 0), r'\A\d++\z', 0) AS BIGINT) AS requests",
        f"{parse_number_with_suffix('get(http_reqs, 1)', '/s')} AS requests_per_second",
        f"{parse_number_with_suffix('get(http_req_failed, 0)', '%')} AS failed_pct",
        *(f"double({name}_exact) AS {name}_ms" for name in _STATISTICS),
        "int(med_exact <= p95_exact) + int(p95_exact <= p99_exact) = 2 AS plausible",
    )


def _statistic_expr(prefix: str) -> str:
    return f"substr(get(filter(http_req_duration, token -> startswith(token, '{prefix}')), 0), {len(prefix) + 1})"


def resource_peaks(lines: DataFrame) -> DataFrame:
    """Compute peak CPU and memory per file and container, ranked by CPU. Malformed samples are skipped."""

    def extract_group(index: int) -> str:
        return f"regexp_extract(line_text, r'{_RESOURCE_LINE}', {index})"

    peaks = summarize(
        lines.where(f"kind = 'resources' AND line_text RLIKE r'{_RESOURCE_LINE}'"),
        ["file_id", f"{extract_group(1)} AS container"],
        "count(*) AS samples",
        f"max(double({extract_group(2)})) AS peak_cpu_pct",
        f"max({parse_memory_mib(extract_group(3))}) AS peak_memory_mib",
    )
    return peaks.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY file_id ORDER BY peak_cpu_pct DESC, container) AS cpu_rank",
    )


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Parse access log lines that are JSON objects into typed columns. Values of the wrong type become null."""
    parsed = compute_once(
        with_json_members(lines.where("kind = 'access'"), "line_text", "members"),
        "members",
        "entry",
    )

    def extract_string(key: str) -> str:
        return (
            json_text.as_string(json_text.member("entry", quoted(key))) + f" AS {key}"
        )

    valid_entries = parsed.where("entry IS NOT NULL").selectExpr(
        "*", extract_string("timestamp")
    )
    return valid_entries.selectExpr(
        "file_id",
        "line_no",
        f"{parse_iso_timestamp('timestamp')} AS logged_at",
        *map(extract_string, ["trace_id", "span_id", "user_id", "endpoint"]),
        json_text.as_integer(json_text.member("entry", "'status_code'"), "INT")
        + " AS status_code",
        extract_string("error_code"),
    )


def malformed_access_lines(lines: DataFrame) -> DataFrame:
    """Return the access log lines that `parse_access_lines` drops because they aren't JSON objects."""
    return lines.where(f"kind = 'access' AND NOT {json_text.is_object('line_text')}")
