"""Tests for streaming crash recovery, graceful shutdown, state expiry and independence from batch boundaries."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.java_gateway import ensure_callback_server_started

from eventweir.jobs import all_jobs
from eventweir.jobs.sql import has_sql, load_sql
from eventweir.sources.files import Folder
from eventweir.sources.inputs import SCHEMAS
from eventweir.sources.table import IntegrityError, Table, load
from eventweir.streaming import counts, monitors, sinks
from eventweir.streaming.runner import (
    REPLAY_BATCHES_SETTING,
    run_available_now,
    foreach_batch,
    read_parquet_stream,
    replay,
    replay_to_sink,
    run_until_stopped,
)
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    record,
    collect_sorted_rows,
    run_sql,
)
from tests.test_estimates import assert_between_safe_and_all_events

STREAM_JOBS = {name: job for name, job in all_jobs().items() if "stream" in name}


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that runs a streaming job, restarting it for each batch, and returns the sink path."""

    def run_batches(job, table_name, *batches, **options):
        for batch in batches:
            create_df(spark, table_name, batch).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/source")
            source_df = read_parquet_stream(
                spark, f"{tmp_path}/source", SCHEMAS[table_name]
            )
            run_available_now(
                job(source_df, f"{tmp_path}/sink", f"{tmp_path}/state", **options)
            )
        return f"{tmp_path}/sink"

    return run_batches


def test_all_streams_recover_from_post_commit_crashes(spark, tmp_path, monkeypatch):
    """Crash once per table, right after its second version is committed, leaving batches partially applied."""
    data_dir = write_tables(tmp_path / "data", generate_edge_case_rows(seed=11))
    original_create_text = Folder.create_text
    baseline_results = {
        "stream_heavy_users": STREAM_JOBS["stream_heavy_users"](
            spark, data_dir
        ).toArrow()
    }

    def create_then_crash(folder, name, text):
        original_create_text(folder, name, text)
        if name.endswith("0002.json"):
            raise OSError("crash made up for the test")

    def run_with_retries(name):
        for crash_count in count():
            try:
                return (
                    crash_count,
                    STREAM_JOBS[name](spark, data_dir, f"{tmp_path}/{name}").toArrow(),
                )
            except StreamingQueryException as error:
                assert "crash made up for the test" in str(error)

    monkeypatch.setattr(Folder, "create_text", create_then_crash)
    ensure_callback_server_started(spark.sparkContext._gateway)
    with ThreadPoolExecutor(6) as pool:
        for name, (crash_count, result) in zip(
            STREAM_JOBS, pool.map(run_with_retries, STREAM_JOBS)
        ):
            assert crash_count > 0, name
            if has_sql(name):
                assert_same_rows(result, run_sql(data_dir, load_sql(name)))
            elif name == "stream_watermarked_counts":
                # A restart can change when the watermark advances, and therefore which late events are accepted.
                assert_between_safe_and_all_events(
                    spark.createDataFrame(result), data_dir
                )
            else:
                assert_same_rows(result, baseline_results[name])


@pytest.mark.parametrize("moves_atomically", [True, False])
def test_replay_delivers_rows_exactly_once_in_ordered_batches(
    spark, tmp_path, monkeypatch, moves_atomically
):
    monkeypatch.setattr(Folder, "moves_atomically", moves_atomically)
    batches = []

    def job(df):
        return foreach_batch(
            df,
            f"{tmp_path}/state",
            lambda batch_df, batch_id: batches.append(collect_sorted_rows(batch_df)),
        )

    for _ in range(2):
        replay(spark.range(90).repartition(4), "id", f"{tmp_path}/feed", job)
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == [(n,) for n in range(90)]


def test_replay_uses_configured_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    observed_values = set()
    session.conf.set(conf_key, "2000")

    def job(df):
        return foreach_batch(
            df,
            f"{tmp_path}/state",
            lambda batch_df, _: observed_values.add(
                batch_df.sparkSession.conf.get(conf_key)
            ),
        )

    replay(session.range(9), "id", f"{tmp_path}/feed", job)
    assert observed_values == {"2000"}


def test_graceful_shutdown_completes_in_flight_batch(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/source")
    stop_event = Event()
    table = Table(spark, tmp_path / "sink")

    def process_batch(batch_df, batch_id):
        stop_event.set()
        table.append(batch_df, batch_id)

    run_until_stopped(
        foreach_batch(
            read_parquet_stream(spark, f"{tmp_path}/source", "id BIGINT"),
            f"{tmp_path}/state",
            process_batch,
        ),
        stop_event,
    )
    assert table.read().count() == 5
    assert not spark.streams.active


@pytest.mark.parametrize(("ttl_seconds", "kept"), [(3600, [0]), (0, [0, 1])])
def test_dedup_state_expires_by_processing_time(spark, feed, ttl_seconds, kept):
    sink_path = feed(
        counts.deduplicated_log,
        "topic_records",
        [record(0)],
        [record(1)],
        state_ttl_seconds=ttl_seconds,
    )
    assert collect_sorted_rows(load(spark, sink_path), "record_offset") == [
        (offset,) for offset in kept
    ]


def test_rates_are_unchanged_when_timestamp_is_split_across_batches(spark, feed):
    def make_sample(seconds, value):
        return (
            "service_requests_total",
            [{"name": "service", "value": "api"}],
            at(seconds),
            value,
        )

    first_batch = [make_sample(0, 30.0), make_sample(15, 15.0)]
    second_batch = [
        make_sample(15, 90.0),
        make_sample(30, 120.0),
        make_sample(1, 999.0),
    ]
    sink_path = feed(
        monitors.live_request_rates, "metric_samples", first_batch, second_batch
    )
    rates = collect_sorted_rows(load(spark, sink_path), "tick", "requests_per_second")
    assert rates == [(at(15), 2.0), (at(30), 3.0), (at(45), 1.0)]
    assert collect_sorted_rows(
        load(spark, f"{sink_path}_dead_letters"), "scraped_at", "sample_value"
    ) == [(at(1), 999.0)]


def test_late_request_counts_toward_open_quota_window(spark, feed):
    def make_request(log_id, seconds):
        return {"log_id": log_id, "started_at": at(seconds), "client_ip": "10.0.0.1"}

    batches = [make_request(1, 10)], [
        make_request(2, 5),
        make_request(3, 69.9),
        make_request(4, 70),
    ]
    usage_df = load(spark, feed(monitors.quota_usage, "access_logs", *batches, limit=2))
    assert collect_sorted_rows(usage_df, "opened_at", "allowed", "rejected") == [
        (at(10), 2, 1),
        (at(70), 1, 0),
    ]


def test_quota_state_retains_only_recent_clients_and_circuit_breaker_is_stateless(
    spark, tmp_path
):
    session, state_row_counts = spark.newSession(), []
    session.conf.set(REPLAY_BATCHES_SETTING, "5")
    rows = [(n, at(10 * n), "web", "api", f"client{n}", "/", 200) for n in range(300)]
    logs_df = create_df(session, "access_logs", rows)
    for job in (monitors.quota_usage, monitors.breaker_watch):
        sink_path = replay_to_sink(logs_df, "log_id", tmp_path / job.__name__, job)
        assert collect_sorted_rows(load(spark, sink_path), "sum(requests)") == [(300,)]
        assert not (tmp_path / job.__name__ / "state/checkpoint/state").exists()
    for snapshot_dir in tmp_path.glob("quota_usage/state/open_windows/commit=*"):
        state_row_counts.append(spark.read.parquet(str(snapshot_dir)).count())
    assert state_row_counts == [36] * 5


@pytest.mark.parametrize("job", [sinks.event_sink, counts.deduplicated_log])
def test_batch_deduplicates_redeliveries_without_reading_existing_files(
    spark, feed, tmp_path, job
):
    feed(job, "topic_records", [record(0, event_id="a"), record(1, event_id="b")])
    original_contents = {
        file: file.read_bytes() for file in tmp_path.glob("s[it]*/**/*.parquet")
    }
    # Corrupt the existing files so that the next batch fails if it reads any of them.
    for file in original_contents:
        file.write_bytes(b"not parquet")
    sink_path = feed(
        job,
        "topic_records",
        [record(0, event_id="a"), record(2, event_id="c"), record(2, event_id="c")],
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert original_contents and collect_sorted_rows(
        load(spark, sink_path), "event_id"
    ) == [("a",), ("b",), ("c",)]


def test_redelivered_stale_update_does_not_overwrite_newer_update(spark, feed):
    old = (1, at(0), "east", "click", 0, 9)
    new = (2, at(1), "east", "click", 0, 4)
    incomplete = (3, at(2), "east")
    sink_path = feed(sinks.count_sink, "count_updates", [old, new], [old, incomplete])
    assert collect_sorted_rows(load(spark, sink_path), "event_count") == [(4,)]
    assert collect_sorted_rows(load(spark, f"{sink_path}_dead_letters"), "reason") == [
        ("missing event_type",)
    ]


def test_event_sink_creates_table_and_sets_created_at(spark, feed):
    sink_path = feed(
        sinks.event_sink,
        "topic_records",
        [record(0, payload=None), record(1, payload="first")],
        [record(2)],
    )
    assert collect_sorted_rows(
        load(spark, sink_path), "payload", "created_at IS NOT NULL"
    ) == [("first", True)]
    assert collect_sorted_rows(
        load(spark, f"{sink_path}_dead_letters"), "record_offset", "reason"
    ) == [(0, "missing payload")]


def test_event_sink_bootstraps_from_plain_parquet_only_by_copying(
    spark, feed, tmp_path
):
    create_df(spark, "raw_events", [("e", "click", 0, "stored")]).write.parquet(
        f"{tmp_path}/plain"
    )
    with pytest.raises(IntegrityError, match="plain Parquet"):
        Table(spark, tmp_path / "plain")
    sink_path = feed(
        sinks.event_sink, "topic_records", [record(0)], start_from=f"{tmp_path}/plain"
    )
    assert collect_sorted_rows(load(spark, sink_path), "payload") == [("stored",)]


def test_late_parent_span_resolves_orphan_span(spark, feed):
    child = ("t", "child", "parent", "api", "call", 5, 1)
    parent = ("t", "parent", None, "api", "call", 0, 9)
    store = monitors.TraceStore(
        spark, feed(monitors.trace_collector, "trace_spans", [child])
    )
    assert collect_sorted_rows(store.summaries(), "span_count", "orphan_count") == [
        (1, 1)
    ]
    feed(monitors.trace_collector, "trace_spans", [parent, child])
    assert collect_sorted_rows(store.summaries(), "span_count", "orphan_count") == [
        (2, 0)
    ]
    assert collect_sorted_rows(store.trace("t"), "span_id") == [("child",), ("parent",)]
