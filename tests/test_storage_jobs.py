"""Tests for the tables that storage jobs write, in addition to the rows they return."""

import json

import pyarrow.parquet as pq
import pytest

from eventweir.functions.clock import to_epoch_millis
from eventweir.jobs import counting, gateway, load_tests, storage, topic
from eventweir.operators.claim_check import restore_payloads, split_payloads
from eventweir.sources.inputs import SCHEMAS
from eventweir.sources.shards import write_shards
from eventweir.sources.table import IntegrityError, Table
from tests.awkward_tables import write_tables
from tests.support import at, create_df, record, collect_sorted_rows

STORED_EVENT = ("stored", "click", 0, "{}", at(0))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns a reader for its output tables."""

    def run_job(job, **tables):
        job(spark, write_tables(tmp_path / "data", tables), tmp_path / "out")
        return lambda name, *columns: collect_sorted_rows(
            Table(spark, tmp_path / "out" / name).read(), *columns
        )

    return run_job


@pytest.mark.parametrize(
    ("ids", "stored"), [("ab", ["a", "b", "stored"]), ("aba", ["stored"])]
)
def test_strict_insert_is_atomic(run, ids, stored):
    records = [record(n, event_id=event_id) for n, event_id in enumerate(ids)]
    read_output = run(
        storage.raw_events_strict_insert,
        raw_events=[STORED_EVENT],
        topic_records=records,
    )
    assert read_output("events", "event_id") == [(event_id,) for event_id in stored]


def test_upsert_preserves_creation_time_and_is_idempotent(run):
    tables = {
        "raw_events": [STORED_EVENT],
        "topic_records": [record(0, event_id="stored", payload="new"), record(1)],
    }
    first_run_rows = run(storage.raw_events_upsert, **tables)("events")
    assert first_run_rows[1] == ("stored", "click", 0, "new", at(0), "updated")
    assert run(storage.raw_events_upsert, **tables)("events") == [
        (*row[:-1], "unchanged") for row in first_run_rows
    ]


def test_downstream_jobs_read_upserted_table_without_duplicates(spark, run, tmp_path):
    for _ in range(2):
        run(
            storage.raw_events_upsert,
            raw_events=[STORED_EVENT],
            topic_records=[record(0), record(1, event_id="f")],
        )
    input_paths = {name: f"{tmp_path}/data/{name}.parquet" for name in SCHEMAS} | {
        "raw_events": f"{tmp_path}/out/events"
    }
    assert collect_sorted_rows(counting.rebuild_window_counts(spark, input_paths)) == [
        ("click", 0, 3)
    ]
    assert collect_sorted_rows(storage.sink_reconciliation(spark, input_paths)) == []


def test_expiration_is_idempotent_and_later_cutoff_lists_unused_partitions(
    spark, tmp_path
):
    events = [
        (month, "click", to_epoch_millis(f"2024-{month}-05"), "{}")
        for month in ("10", "11", "12")
    ]
    data_dir = write_tables(tmp_path / "data", {"raw_events": events})

    def expire(cutoff):
        report = collect_sorted_rows(
            storage.expire_old_months(spark, data_dir, tmp_path / "out", cutoff)
        )
        return report, {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("out/events/*/*/*.parquet")
        }

    report, file_mtimes = expire("2024-11-15")
    assert (
        report
        == [("2024-10", 1, 0, True), ("2024-11", 1, 1, False), ("2024-12", 1, 1, False)]
        and len(file_mtimes) == 2
    )
    assert expire("2024-11-15") == (report, file_mtimes)
    assert expire("2024-12-15") == (
        [report[0], ("2024-11", 1, 0, True), report[2]],
        file_mtimes,
    )
    [(unused_dir,)] = collect_sorted_rows(
        Table(spark, tmp_path / "out/unused_folders").read()
    )
    assert "/event_month=2024-11/" in unused_dir


def test_schema_evolution_adds_only_observed_columns(run):
    records = [record(0, schema_version=2, source_dc="east", source_region="ignored")]
    new_row, existing_row = run(
        storage.sink_schema_evolution, raw_events=[STORED_EVENT], topic_records=records
    )("events")
    assert existing_row == (*STORED_EVENT, None) and new_row[5:] == ("east",)


def test_every_record_is_either_accepted_or_dead_lettered(run):
    headers = [{"name": "origin", "value": "test"}]
    records = [
        record(0, event_id="🙂" * 255),
        record(1, event_id="x" * 256, headers=headers),
    ]
    read_output = run(storage.sink_dead_letters, topic_records=records)
    assert read_output("storable", "record_offset") == [(0,)]
    assert read_output("dead_letters", "record_offset", "headers") == [(1, headers)]
    assert read_output("dead_letters_per_reason") == [("event_id too long", 1)]


def test_reconciliation_reports_totals_and_raises_on_duplicate_id(run):
    read_output = run(
        storage.sink_reconciliation,
        raw_events=[STORED_EVENT],
        topic_records=[record(0), record(1)],
    )
    assert read_output("totals") == [("pending", 1), ("table", 1), ("topic", 2)]
    with pytest.raises(IntegrityError, match="'stored' 2 times"):
        run(storage.sink_reconciliation, raw_events=[STORED_EVENT, STORED_EVENT])


def test_backfill_or_rebuild_that_loses_rows_is_not_published(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "eventweir.operators.storage.fill_renamed", lambda rows, old, new: rows.limit(1)
    )
    monkeypatch.setattr(
        "eventweir.operators.windows.count_all",
        lambda rows: rows.selectExpr("0 AS event_count"),
    )
    for job, table in [
        (storage.backfill_renamed_column, "archive"),
        (counting.rebuild_window_counts, "counts"),
    ]:
        with pytest.raises(IntegrityError):
            run(job, raw_events=[STORED_EVENT], topic_records=[record(0), record(1)])
        assert not Table(spark, tmp_path / "out" / table).exists()


def test_blobs_are_deduplicated_and_missing_blob_raises(spark):
    events_df = create_df(
        spark,
        "event_id STRING, payload STRING",
        [("a", "large"), ("b", "large"), ("c", "tiny")],
    )
    events_with_refs_df, blobs_df = split_payloads(events_df, threshold_bytes=5)
    assert blobs_df.count() == 1
    assert collect_sorted_rows(
        restore_payloads(events_with_refs_df, blobs_df), "event_id", "payload"
    ) == collect_sorted_rows(events_df)
    with pytest.raises(Exception, match="no blob at"):
        restore_payloads(events_with_refs_df, blobs_df.limit(0)).collect()


def test_blobs_are_written_in_small_row_groups(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        {"raw_events": [(str(n), "click", 0, str(n)) for n in range(250)]},
    )
    storage.claim_check_payloads(spark, data_dir, tmp_path / "out", threshold_bytes=1)
    file_metadata = [
        pq.read_metadata(file) for file in tmp_path.glob("out/blobs/*/*.parquet")
    ]
    assert (
        max(
            metadata.row_group(n).num_rows
            for metadata in file_metadata
            for n in range(metadata.num_row_groups)
        )
        <= 100
    )


def test_missing_or_corrupt_shards_are_reported_and_empty_shards_succeed(
    spark, tmp_path
):
    events_df = create_df(
        spark, "raw_events", [(f"e{n}", "click", n, "{}") for n in range(3)]
    )
    shard_paths = write_shards(events_df, f"{tmp_path}/stores", shards=5)
    # A deliberately corrupted shard that fails only at read time.
    (tmp_path / "corrupt.parquet").write_text("not parquet")
    shard_paths |= {9: f"{tmp_path}/gone", 10: f"{tmp_path}/corrupt.parquet"}
    counts_df = topic.scatter_gather_counts(spark, {}, tmp_path, shard_paths)
    assert collect_sorted_rows(
        counts_df, "events", "latest_occurred_at", "failed_shards"
    ) == [(3, 2, "9,10")]
    (_, missing_error), (_, corrupt_error) = collect_sorted_rows(
        Table(spark, tmp_path / "failures").read()
    )
    assert "PATH_NOT_FOUND" in missing_error and "corrupt.parquet" in corrupt_error


def test_benchmark_history_inserts_each_report_once(run):
    run(
        load_tests.benchmark_history,
        log_lines=[(1, 1, "summary", "http_reqs.: 10 1/s")],
    )
    lines = [
        (1, 1, "summary", "http_reqs.: 99 1/s"),
        (2, 1, "summary", "http_reqs.: 20 1/s"),
    ]
    assert run(load_tests.benchmark_history, log_lines=lines)(
        "history", "file_id", "requests"
    ) == [(1, 10), (2, 20)]


def test_passing_load_run_is_reported_as_json(run, tmp_path):
    samples = [
        (n, 1, "sustained", at(n / 100), 1, 1, 503 if n < 99 else 202, 1000)
        for n in range(10_000)
    ]
    run(load_tests.load_run_report, load_samples=samples)
    [report] = [
        json.loads(file.read_text())
        for file in tmp_path.glob("out/runs/commit=*/*.json")
    ]
    assert (report["verdict"], report["error_rate"]) == ("PASS", 0.0099)


def test_initial_baseline_is_not_overwritten(run):
    for status in (200, 500):
        read_output = run(
            gateway.service_baseline,
            access_logs=[(1, at(0), "web", "api", "10.0.0.1", "/", status)],
        )
    assert read_output("baseline", "error_rate_pct") == [(0.0,)]
    assert read_output("snapshots", "error_rate_pct") == [(100.0,)]
