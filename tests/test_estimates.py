"""Test that approximate aggregations and fitted models stay within their error bounds of the exact results."""

import json
import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from eventweir.jobs import counting, load_tests, metrics, reliability, topic
from eventweir.jobs.sql import load_sql
from eventweir.operators import dedup, forecast, load_runs, sharding
from eventweir.sources.inputs import read_table
from eventweir.sources.scratch import materialize
from eventweir.sources.table import Table
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import at, create_df, collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


def exact(data_dir, statement, num_key_columns):
    rows = [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_distinct_ids_are_estimated_within_three_percent(spark, data):
    statement = """SELECT coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT event_id)
        FROM (SELECT make_timestamp(epoch_us(appended_at))::DATE AS day, event_id FROM topic_records)
        WHERE event_id IS NOT NULL GROUP BY ROLLUP (day)"""
    expected = exact(data, statement, 1)
    for period, record_count, estimate, duplicate_ratio in collect_sorted_rows(
        counting.approx_distinct_events(spark, data)
    ):
        expected_count, expected_distinct = expected.pop((period,))
        assert record_count == expected_count and 1 <= estimate <= record_count
        assert abs(estimate - expected_distinct) <= max(2, 0.03 * expected_distinct)
        assert duplicate_ratio == pytest.approx(1 - estimate / record_count)
    assert not expected


def test_distinct_estimate_stays_accurate_beyond_sketch_exact_range(spark):
    columns = [
        "string(id % 1000000) AS event_id",
        "timestamp_seconds(id) AS appended_at",
    ]
    records_df = spark.range(1_500_000).selectExpr(*columns)
    [(estimate,)] = collect_sorted_rows(
        dedup.estimate_distinct_ids(records_df).where("period = 'all'"), "distinct_ids"
    )
    assert estimate == pytest.approx(1_000_000, rel=0.03)


def test_label_cardinalities_are_estimated_within_five_percent(spark, data):
    statement = """SELECT metric, l.name, count(DISTINCT l.value) FROM (SELECT metric, unnest(labels) AS l
        FROM metric_samples) WHERE l.name IS NOT NULL AND l.value IS NOT NULL GROUP BY ALL"""
    expected = exact(data, statement, 2)
    for metric, label, estimate, over_limit in collect_sorted_rows(
        metrics.label_cardinality_guard(spark, data)
    ):
        [cardinality] = expected.pop((metric, label))
        assert abs(estimate - cardinality) <= max(
            2, 0.05 * cardinality
        ) and over_limit == (estimate > 100)
    assert not expected


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data):
    statement = f"""SELECT service, period, list(duration_us ORDER BY duration_us)
        FROM (SELECT *, unnest([day::VARCHAR, 'all']) AS period FROM ({load_sql("dated_requests")}))
        WHERE service IS NOT NULL AND duration_us IS NOT NULL GROUP BY ALL"""
    expected = exact(data, statement, 2)
    for service, period, n, *estimates in collect_sorted_rows(
        reliability.approx_latency_percentiles(spark, data)
    ):
        [sorted_durations] = expected.pop((service, period))
        assert n == len(sorted_durations) and estimates == sorted(estimates)
        for p, estimate in zip([0.5, 0.95, 0.99], estimates):
            min_rank = max(math.floor((p - 0.005) * n), 1)
            max_rank = min(math.ceil((p + 0.005) * n) + 1, n)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )
    assert not expected


def assert_between_safe_and_all_events(counts_df, data_dir):
    statement = f"""SELECT event_type, window_start, count(*) FILTER (window_start + 60000 > clock), count(*)
        FROM (SELECT *, occurred_at // 60000 * 60000 AS window_start, max(occurred_at) OVER (ORDER BY arrival) AS clock
              FROM ({load_sql("arrived_events")}) WHERE occurred_at BETWEEN 1 AND 253402300799999)
        GROUP BY ALL"""
    actual_counts = {row[:2]: row[2] for row in collect_sorted_rows(counts_df)}
    for window, (on_time_count, total_count) in exact(data_dir, statement, 2).items():
        assert on_time_count <= actual_counts.pop(window, 0) <= total_count
    assert not actual_counts


def test_watermarked_counts_include_all_on_time_events(spark, data):
    assert_between_safe_and_all_events(
        counting.stream_watermarked_counts(spark, data), data
    )


def test_heavy_hitters_are_reported_within_error_bounds(spark, data):
    exact_counts = Counter(
        run_sql(data, load_sql("user_records"))["user_id"].to_pylist()
    )
    heavy_hitters = collect_sorted_rows(topic.stream_heavy_users(spark, data))
    assert {row[0] for row in heavy_hitters} >= {
        user for user, n in exact_counts.items() if n > 0.01 * exact_counts.total()
    }
    for user, estimate, total in heavy_hitters:
        assert total == exact_counts.total() and exact_counts[user] >= 0.008 * total
        assert abs(estimate - exact_counts[user]) <= 0.001 * total


def test_user_summary_respects_capacity_and_error_bounds_on_overflow(spark):
    rng = Random(3)
    exact_counts = Counter()
    summary_df = None
    for hot_user in ("early", "late", "late"):
        other_users = [f"u{n}" for n in range(300)]
        users = rng.choices([hot_user, "steady"] * 100 + other_users, k=500)
        exact_counts.update(users)
        records_df = create_df(
            spark,
            "payload STRING",
            [(json.dumps({"user_id": user}),) for user in users],
        )
        summary_df = materialize(
            sharding.merge_user_counters(summary_df, records_df, capacity=10)
        )
    (_, total, undercount), *counters = collect_sorted_rows(summary_df)
    assert total == 1500 and len(counters) == 11 and 0 < undercount <= total / 11
    estimated_counts = Counter({user: n for user, n, _ in counters})
    assert all(
        estimated_counts[user] <= n <= estimated_counts[user] + undercount
        for user, n in exact_counts.items()
    )


def test_latency_model_matches_least_squares_fit(spark, data):
    statement = """SELECT scenario, list([1, virtual_users, bytes_sent / 1024, duration_us / 1000]) FROM load_samples
        WHERE status_code BETWEEN 200 AND 399 AND virtual_users + duration_us IS NOT NULL GROUP BY scenario"""
    expected = exact(data, statement, 1)
    for scenario, sample_count, *model in collect_sorted_rows(
        load_tests.latency_cost_model(spark, data)
    ):
        matrix = np.array(expected.pop((scenario,))[0])
        coefficients, [squared_error], *_ = np.linalg.lstsq(matrix[:, :3], matrix[:, 3])
        assert sample_count == len(matrix)
        assert model == pytest.approx(
            [*coefficients, math.sqrt(squared_error / sample_count)], rel=1e-6
        )
    assert not expected


def test_latency_model_is_null_without_unique_fit(spark):
    size_fns = {
        "constant": lambda n: 700,
        "collinear": lambda n: 100 + 333 * n,
        "exact": lambda n: 1024 * n * n,
    }
    samples = [
        (0, 0, scenario, at(0), users, size_fn(users), 202, 5000 + 2000 * users)
        for scenario, size_fn in size_fns.items()
        for users in (3, 10, 17, 40)
    ]
    collinear, constant, fitted = collect_sorted_rows(
        load_runs.fit_latency_model(create_df(spark, "load_samples", samples))
    )
    assert collinear[2:] == constant[2:] == (None,) * 4
    assert fitted[2:] == pytest.approx((5, 2, 0, 0), abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, tmp_path, scale):
    predictions = counting.traffic_forecast(
        spark, str(data_root / scale), tmp_path
    ).toPandas()
    [(forecast_error, baseline_error)] = collect_sorted_rows(
        Table(spark, tmp_path / "errors").read()
    )
    totals = predictions.groupby("hour_start")[["actual", "forecast"]].sum()
    assert forecast_error == pytest.approx(
        (totals.actual - totals.forecast).abs().sum()
    )
    assert forecast_error < baseline_error
    assert (
        set(predictions.groupby("event_type").size()) == {168}
        and predictions.forecast.min() >= 0
    )
    records_df = read_table(spark, str(data_root / scale), "topic_records").where(
        "event_type IS NOT NULL"
    )
    assert (
        0.25
        <= totals.forecast.sum() / ((records_df.count() - totals.actual.sum()) / 5)
        <= 2
    )


def test_forecast_learns_seasonality_and_ignores_outliers_and_holdout_week(spark):
    def forecast_with_peaks(*peak_hours):
        count_expr = f"IF(id IN ({', '.join(map(str, peak_hours))}), 5000, IF(id % 24 < 12, 2, 6))"
        records_df = spark.range(3 * 168).selectExpr(
            "'click' AS event_type",
            "timestamp_seconds(id * 3600) AS appended_at",
            f"explode(sequence(1, {count_expr}))",
        )
        return [
            value
            for _, value in collect_sorted_rows(
                forecast.backtest_last_week(records_df), "hour_start", "forecast"
            )
        ]

    predictions = np.array(forecast_with_peaks(100))
    assert list(predictions) == forecast_with_peaks(100, 400)
    assert predictions / predictions.mean() == pytest.approx(
        ([0.5] * 12 + [1.5] * 12) * 7, rel=0.05
    )


@pytest.mark.parametrize(
    "events",
    [
        "IF(id % 24 = 2, 100, 7) + pmod(hash(id), 7)",
        "IF(id % 168 = 50, 900, 7) + pmod(hash(id), 7)",
        "int((IF(id % 24 < 12, 10, 30) + pmod(hash(id), 3)) * pow(1.2, id / 168))",
    ],
    ids=["nightly peak", "weekly peak", "growth"],
)
def test_forecast_captures_recurring_peaks_and_trend(spark, events):
    records_df = spark.range(5 * 168).selectExpr(
        "'click' AS event_type",
        "timestamp_seconds(id * 3600) AS appended_at",
        f"explode(sequence(1, {events}))",
    )
    [(forecast_error, baseline_error)] = collect_sorted_rows(
        forecast.holdout_errors(forecast.backtest_last_week(records_df))
    )
    assert forecast_error <= baseline_error
