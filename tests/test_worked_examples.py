"""Tests that compare job output with hand-computed results for boundary cases."""

from datetime import date

import pytest

from eventweir.jobs import counting, gateway, metrics, topic
from tests.awkward_tables import DAY, write_tables
from tests.support import at, record, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path, tables))
    )


def make_access_log(log_id, seconds, **overrides):
    defaults = {
        "entrypoint": "web",
        "client_ip": "10.0.0.1",
        "request_path": "/v1/events",
        "status_code": 202,
    }
    return {"log_id": log_id, "started_at": at(seconds), **defaults, **overrides}


def test_shadow_gate_allows_20_percent_more_latency_and_counts_refused_connections_for_two_days(
    run,
):
    shadow_fields = {"service": "api-shadow", "duration_us": 12_000}
    logs = [
        make_access_log(0, 0, service="api", duration_us=10_000),
        make_access_log(1, 1, **shadow_fields),
        make_access_log(2, DAY, **shadow_fields, network_error="refused"),
        make_access_log(
            3, 2 * DAY, **shadow_fields, network_error="timeout", status_code=500
        ),
    ]
    assert run(gateway.shadow_gate, access_logs=logs) == [
        ("api", date(2025, 1, 20), 0.0, 0.0, 10.0, 12.0, 0, True),
        ("api", date(2025, 1, 21), 0.0, 0.0, 10.0, 12.0, 1, False),
        ("api", date(2025, 1, 22), None, 50.0, None, 12.0, 1, False),
    ]


def test_retention_loss_counts_only_unconsumed_records_older_than_one_week(run):
    append_times = {
        (0, 10): 0,
        (0, 50): 0.5,
        (0, 51): 1,
        (1, 7): 0,
        (1, 9): 7 * DAY + 1,
    }
    records = [
        record(offset, partition_id=partition, appended_at=at(seconds))
        for (partition, offset), seconds in append_times.items()
    ]
    commits = [(1, at(0), "slow", 0, 99), (2, at(0), "slow", 0, 50)]
    commits += [(3, at(0), "done", 0, 52), (4, at(0), "done", 1, 10)]
    losses = run(topic.retention_loss, topic_records=records, offset_commits=commits)
    assert losses == [("done", 0, 0, 0, None), ("slow", 4, 2, 2, at(0))]


def test_delivery_is_on_time_only_within_30_seconds_after_request(run):
    deliveries = [
        ("prompt", 130),
        ("slow", 130.5),
        ("slow", 200),
        ("early", 99),
        ("CASE", 101),
    ]
    records = [
        record(
            n,
            appended_at=at(seconds),
            headers=[{"name": "traceparent", "value": f"00-{trace_id}-00-01"}],
        )
        for n, (trace_id, seconds) in enumerate(deliveries)
    ]
    logs = [
        make_access_log(n, 100, trace_id=trace_id)
        for n, trace_id in enumerate(["prompt", "slow", "early", "case", None])
    ]
    logs.append(make_access_log(9, 100, trace_id="refused", status_code=422))
    lost_or_delayed = run(
        topic.lost_after_accept, topic_records=records, access_logs=logs
    )
    assert lost_or_delayed == [
        (1, "slow", at(130.5), "delayed"),
        (2, "early", None, "lost"),
        (3, "case", None, "lost"),
    ]


def test_recovery_times_include_only_incidents_with_known_start_and_end(run):
    labels = [{"name": "service", "value": "api"}]
    health_samples = [
        ("server_up", labels, at(15 * n), float(up)) for n, up in enumerate("10001010")
    ]
    alert_samples = [
        ("alert_firing", labels, at(seconds), 1.0) for seconds in (20, 35, 90, 120)
    ]
    assert run(
        metrics.incident_recovery_times, metric_samples=health_samples + alert_samples
    ) == [("api", 3, 1, 1, 10.0, 40.0, 45.0)]


def test_daily_active_users_are_counted_by_event_time_regardless_of_lateness(run):
    events = [
        ("a", "ann", 0),
        ("b", "ann", DAY),
        ("c", "bob", 5),
        ("d", "bob", 9),
        ("a", "eve", 0),
    ]
    records = [
        record(
            n,
            event_id=event_id,
            occurred_at=1000 * seconds,
            payload=f'{{"user_id": "{user_id}"}}',
        )
        for n, (event_id, user_id, seconds) in enumerate(events)
    ]
    assert run(counting.custom_stream_processors, topic_records=records) == [
        ("click", 0, 2),
        ("click", 1000 * DAY, 1),
    ]
