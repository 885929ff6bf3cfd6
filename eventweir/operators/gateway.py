"""Evaluate gateway access logs against admission, rate limit, circuit breaker and canary routing policies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventweir.functions.clock import HOUR_US, SECOND_US, period_start
from eventweir.functions.hashing import is_in_sample, token
from eventweir.functions.web import endpoint, in_networks, ipv4_to_long
from eventweir.operators.claims import with_claims
from eventweir.operators.consumers import INGEST_PATH
from eventweir.operators.ingest import MAX_BODY_BYTES
from eventweir.operators.relational import union_by_name, summarize
from eventweir.operators.scans import scan_preceding, total
from eventweir.operators.skew import attach

# Loopback and the private IPv4 ranges.
ALLOWED_NETWORKS = ("127.0.0.0/8", "10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")
# Percentage of clients included at each rollout stage.
ROLLOUT_STAGES = (5, 10, 25, 50, 100)
# Per-client rate limit: REQUEST_LIMIT requests per LIMIT_SECONDS.
REQUEST_LIMIT = 10
LIMIT_SECONDS = 60

_INGEST_OUTCOME = """CASE WHEN status_code = 202 THEN 'accepted' WHEN status_code = 200 THEN 'duplicate'
    WHEN status_code IN (400, 422) THEN 'invalid' WHEN status_code = 429 THEN 'rate_limited'
    WHEN status_code = 503 THEN 'unavailable' ELSE 'other' END"""


def hourly_ingest_outcomes(logs: DataFrame) -> DataFrame:
    """Compute the hourly count and share of ingestion requests by outcome."""
    outcomes = summarize(
        logs.where(f"{endpoint('request_path')} = '{INGEST_PATH}'"),
        [
            f"{period_start('started_at', HOUR_US)} AS hour_start",
            f"{_INGEST_OUTCOME} AS outcome",
        ],
        "count(*) AS requests",
    )
    return outcomes.selectExpr(
        "*", "requests / sum(requests) OVER (PARTITION BY hour_start) AS share"
    )


def audit_policy(
    logs: DataFrame,
    networks: Sequence[str] = ALLOWED_NETWORKS,
    max_body_bytes: int = MAX_BODY_BYTES,
) -> DataFrame:
    """Return the expected policy `verdict` for each request and whether the logged status `agrees` with it."""
    with_address = logs.selectExpr("*", f"{ipv4_to_long('client_ip')} AS address")
    evaluated = with_address.selectExpr(
        "*", f"{in_networks('address', networks)} AS ip_allowed"
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT ip_allowed THEN 403 WHEN status_code = 429 THEN 429
            WHEN bytes_in > {max_body_bytes} THEN 413 WHEN NOT auth_ok THEN 401 END AS refusal""",
    )
    return evaluated.selectExpr(
        "log_id",
        "ip_allowed",
        "coalesce(string(refusal), 'pass') AS verdict",
        "coalesce(status_code = refusal, status_code NOT IN (401, 403, 413)) AS agrees",
    )


def check_sliding_rate_limit(
    logs: DataFrame, limit: int = REQUEST_LIMIT, seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """Check each request against its client's request count in the trailing window, including rejected requests.

    Each request emits +1 when it starts and -1 when it leaves the window. Unlike a sliding window
    frame, a running sum of these deltas has the same per-row cost at any request rate.
    """
    deltas = logs.selectExpr(
        "log_id", "client_ip", "started_at", "explode(array(1, -1)) AS change"
    )
    order = [
        f"unix_micros(started_at) + IF(change < 0, {seconds * SECOND_US}, 0)",
        "change",
        "log_id",
    ]
    counts = scan_preceding(
        deltas, ["client_ip"], order, present=total("change")
    ).where("change > 0")
    return counts.selectExpr(
        "log_id",
        "client_ip",
        "present + 1 AS in_window",
        f"present < {limit} AS allowed",
    )


def quota_windows(
    logs: DataFrame, seconds: int = LIMIT_SECONDS, open_windows: DataFrame | None = None
) -> DataFrame:
    """Count `requests` per client and quota window. The first request outside a window opens the next one.

    `open_windows` holds the `opened_at` of each client's latest window from a previous call. These windows
    are also returned, with their newly assigned requests, including any that predate the window start.
    """
    requests = logs.selectExpr(
        "client_ip", "unix_micros(started_at) AS instant", "log_id", "1L AS requests"
    )
    if open_windows is not None:
        window_starts = open_windows.selectExpr(
            "client_ip", "unix_micros(opened_at) AS opened"
        )
        requests = attach(requests, window_starts, ["client_ip"]).selectExpr(
            "client_ip", "greatest(instant, opened) AS instant", "log_id", "requests"
        )
        requests = requests.union(
            window_starts.selectExpr(
                "client_ip", "opened", "0L AS log_id", "0L AS requests"
            )
        )
    windowed = with_claims(requests, "client_ip", seconds * SECOND_US, ["log_id"])
    return summarize(
        windowed,
        ["client_ip", "timestamp_micros(claim_start) AS opened_at"],
        "sum(requests) AS requests",
    )


def quota_decision_exprs(limit: int = REQUEST_LIMIT) -> list[str]:
    """Return SQL expressions that split a window's `requests` into allowed and rejected counts."""
    return [
        f"least(requests, {limit}) AS allowed",
        f"greatest(requests - {limit}, 0) AS rejected",
    ]


def circuit_breaker_counts(logs: DataFrame, seconds: int = 10) -> DataFrame:
    """Count requests and errors per service and tumbling window."""
    return summarize(
        logs.where("service IS NOT NULL"),
        [
            "service",
            f"{period_start('started_at', seconds * SECOND_US)} AS period_start",
        ],
        "count(*) AS requests",
        "count_if(status_code BETWEEN 500 AND 599) AS server_errors",
        "count(network_error) AS network_errors",
    )


def circuit_breaker_exprs(
    max_server_error_ratio: float = 0.5, max_network_error_ratio: float = 0.3
) -> list[str]:
    """Return SQL expressions for the error ratios of `circuit_breaker_counts` and whether they trip the breaker."""
    return [
        "server_errors / requests AS server_error_ratio",
        "network_errors / requests AS network_error_ratio",
        f"""server_errors > {max_server_error_ratio}BD * requests
            OR network_errors > {max_network_error_ratio}BD * requests AS tripped""",
    ]


def rollout_shares(
    logs: DataFrame, stages: Sequence[int] = ROLLOUT_STAGES
) -> DataFrame:
    """Count the clients and requests that a stable hash split routes to the new backend, per service and stage."""
    clients = summarize(
        logs.where("service IS NOT NULL"),
        ["service", "client_ip"],
        "count(*) AS requests",
    )
    client_stages = clients.selectExpr(
        "service", "requests", f"{token('client_ip')} AS token"
    ).selectExpr("*", f"explode(array({', '.join(map(str, stages))})) AS stage_pct")
    is_canary = is_in_sample("token", "stage_pct")
    return summarize(
        client_stages,
        ["service", "stage_pct"],
        f"count_if({is_canary}) AS new_clients",
        f"sum(IF({is_canary}, requests, 0)) AS new_requests",
        f"sum(IF({is_canary}, requests, 0)) / sum(requests) AS request_share",
    )
