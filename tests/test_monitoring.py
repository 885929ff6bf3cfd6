"""Tests for rollout and alert threshold boundaries, the service call graph and declarative dashboards."""

from datetime import date, timedelta

import pytest

from eventweir.jobs.metrics import dashboard_expression_eval
from eventweir.jobs.sql import load_sql
from eventweir.operators import metrics, reliability, rollout, service_graph
from eventweir.plans.dashboard import evaluate_dashboard
from eventweir.sources.scratch import materialize
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import assert_same_rows, at, create_df, collect_sorted_rows, run_sql


def requests(service, day, request_count, error_count, duration_us):
    return [
        {
            "service": service,
            "started_at": at(day * 86_400),
            "status_code": status,
            "duration_us": duration_us,
        }
        for status in [500] * error_count + [200] * (request_count - error_count)
    ]


def test_baseline_comparison_passes_at_exact_thresholds(spark):
    daily_stats = [
        (0, 1000, 2, 110),
        (7, 1000, 7, 143),
        (8, 1000, 8, 143),
        (9, 1, 0, 144),
        (10, 1, 0, None),
    ]
    logs_df = create_df(
        spark,
        "access_logs",
        [row for stats in daily_stats for row in requests("api", *stats)],
    )
    verdicts = collect_sorted_rows(
        rollout.compare_to_baseline(logs_df), "day", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == ["go", "stop", "stop", "unknown"]


def test_alert_requires_burn_rate_strictly_above_threshold(spark):
    daily_stats = [(0, 625, 9, 1), (1, 624, 9, 1), (2, 500, 3, 1)]
    logs_df = create_df(
        spark,
        "access_logs",
        [row for stats in daily_stats for row in requests("api", *stats)],
    )
    severities = collect_sorted_rows(
        reliability.burn_rates(logs_df), "minute_start", "severity"
    )
    assert [severity for _, severity in severities] == ["P2", "P1", "none"]


def test_unhealthy_day_resets_streak_but_keeps_rollout_percentage(spark):
    daily_health = [
        ("api", date(2025, 1, 1) + timedelta(n), flag == "+")
        for n, flag in enumerate("-+++-+++-++-")
    ]
    rollout_rows = collect_sorted_rows(
        rollout.with_rollout_percentage(
            create_df(spark, "service STRING, day DATE, clean BOOLEAN", daily_health)
        )
    )
    assert [row[-1] for row in rollout_rows] == [
        5,
        10,
        25,
        25,
        25,
        25,
        50,
        50,
        50,
        50,
        100,
        100,
    ]


def test_counter_decrease_is_treated_as_reset(spark):
    samples_df = create_df(
        spark,
        "metric_samples",
        [("n_total", [], at(n), value) for n, value in enumerate([5, 9, 2, 4])],
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            metrics.compute_counter_increases(samples_df), "scraped_at", "increase"
        )
    ] == [None, 4, 2, 2]


def test_migration_order_handles_cycles_and_more_than_64_services(spark):
    client_calls = [(f"client{n}", "é") for n in range(70)]
    calls = [
        *client_calls,
        ("é", "z"),
        ("z", "m"),
        ("m", "é"),
        ("m", "cache"),
        ("cache", "db"),
        ("é", "db"),
    ]
    spans = [
        (str(trace_id), span_id, parent_id, service, "call", 0, 1)
        for trace_id, (caller, callee) in enumerate(calls)
        for span_id, parent_id, service in [
            ("outer", None, caller),
            ("inner", "outer", callee),
        ]
    ]
    order_by_service = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            service_graph.migration_order(create_df(spark, "trace_spans", spans))
        )
    }
    assert order_by_service == {
        "db": ("db", False, 1, 74),
        "cache": ("cache", False, 2, 73),
        **dict.fromkeys("ézm", ("m", True, 3, 72)),
        **{client: (client, False, 4, 0) for client, _ in client_calls},
    }


@pytest.fixture(scope="module")
def dashboard(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
    )
    return data_dir, materialize(dashboard_expression_eval(spark, data_dir))


@pytest.mark.parametrize(
    ("panel", "chart", "labels", "value"),
    [
        ("total requests", "total_requests_fallback", "''", "total_requests"),
        (
            "p95 latency in seconds",
            "latency_histogram_quantiles",
            "''",
            "p95_ms / 1000",
        ),
        ("bytes out per second", "traffic_timeline", "''", "bytes_out_per_second"),
        ("mean payload in bytes", "traffic_timeline", "''", "mean_payload_bytes"),
        ("healthy servers", "capacity_gauges", "''", "healthy_servers"),
        (
            "requests per second by status",
            "stream_request_rates",
            "'code=' || label_value",
            "if(dimension = 'code', requests_per_second, NULL)",
        ),
    ],
)
def test_declarative_panels_match_standard_charts(
    dashboard, panel, chart, labels, value
):
    data_dir, points_df = dashboard
    query = f"SELECT {labels} AS labels, tick, {value} AS value FROM ({load_sql(chart)}) WHERE value IS NOT NULL"
    assert_same_rows(
        points_df.where(points_df.panel == panel).drop("panel").toArrow(),
        run_sql(data_dir, query),
    )


def test_expressions_match_full_label_values_and_support_arbitrary_ranges(spark):
    samples = [
        ("n_total", [{"name": "code", "value": code}], at(seconds), seconds * rate)
        for code, rate in [("200", 3), ("2000", 1)]
        for seconds in (0, 15)
    ]

    def evaluate(expression):
        panels = [{"title": "panel", "expression": expression}]
        return collect_sorted_rows(
            evaluate_dashboard(
                create_df(spark, "metric_samples", samples), {"panels": panels}
            )
        )

    total_rate_expr = {"op": "rate", "metric": "n_total", "seconds": 45}
    ratio_expr = {
        "op": "ratio",
        "left": {**total_rate_expr, "where": {"code": "2.."}},
        "right": total_rate_expr,
    }
    assert evaluate({"op": "scale", "of": ratio_expr, "factor": 100}) == [
        ("panel", "", at(s), 75.0) for s in (15, 30, 45)
    ]
    with pytest.raises(ValueError, match="'median'"):
        evaluate({"op": "median"})
