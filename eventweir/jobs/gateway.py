"""Gateway access log jobs: admission control, rate limiting, circuit breaking and rollouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import gateway, rollout
from eventweir.sources.daily_table import load_daily
from eventweir.sources.inputs import Inputs, read_table
from eventweir.sources.scratch import resolve_output_path
from eventweir.sources.table import save, get_or_create_table
from eventweir.streaming import monitors
from eventweir.streaming.runner import replay_to_sink


def _read_access_logs(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_table(spark, data, "access_logs")


def ingest_outcome_breakdown(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate ingestion requests by hour and response outcome."""
    return gateway.hourly_ingest_outcomes(_read_access_logs(spark, data))


def gateway_policy_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Evaluate the policy for each request and flag mismatches with the gateway's actual response."""
    return gateway.audit_policy(_read_access_logs(spark, data))


def sliding_window_limit(
    spark: SparkSession,
    data: Inputs,
    limit: int = gateway.REQUEST_LIMIT,
    seconds: int = gateway.LIMIT_SECONDS,
) -> DataFrame:
    """Report which requests a per-client sliding-window rate limit would reject."""
    return gateway.check_sliding_rate_limit(
        _read_access_logs(spark, data), limit, seconds
    )


def stream_fixed_window_limit(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the access log and track each client's quota usage in a fixed window starting at its first request."""
    requests = _read_access_logs(spark, data).select(
        "log_id", "started_at", "client_ip"
    )
    sink = replay_to_sink(
        requests, "unix_micros(started_at)", output, monitors.quota_usage
    )
    return load_daily(spark, sink)


def stream_breaker_checks(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the access log and flag 10-second windows in which a service's errors would trip the circuit breaker."""
    requests = _read_access_logs(spark, data).select(
        "started_at", "service", "status_code", "network_error"
    )
    sink = replay_to_sink(
        requests, "unix_micros(started_at)", output, monitors.breaker_watch
    )
    return load_daily(spark, sink).drop("server_errors", "network_errors")


def canary_split(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report each service's canary traffic share per rollout stage, using a deterministic client split."""
    return gateway.rollout_shares(_read_access_logs(spark, data))


def service_baseline(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write weekly snapshots per service. The first is saved as its baseline, which later runs don't overwrite."""
    output_path = resolve_output_path(spark, output)
    snapshots = save(
        rollout.weekly_snapshots(_read_access_logs(spark, data)),
        f"{output_path}/snapshots",
    )
    get_or_create_table(
        snapshots.where("is_baseline").drop("is_baseline"), f"{output_path}/baseline"
    )
    return snapshots.drop("is_baseline")


def baseline_gate(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compare each service's daily metrics with its first-week baseline and flag when a migration must stop."""
    return rollout.compare_to_baseline(_read_access_logs(spark, data))


def shadow_gate(spark: SparkSession, data: Inputs) -> DataFrame:
    """Check that each shadow deployment has matched its primary over the last two days."""
    return rollout.compare_shadow_to_primary(_read_access_logs(spark, data))


def canary_promotion_gate(spark: SparkSession, data: Inputs) -> DataFrame:
    """Determine the traffic share that each canary qualifies for on each day."""
    return rollout.evaluate_canary_stages(_read_access_logs(spark, data))
