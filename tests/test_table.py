"""Tests that table writes are atomic, replayed batches are ignored and writers delete only their own files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from eventweir.functions.clock import to_epoch_millis
from eventweir.sources.daily_table import DailyTable, load_daily
from eventweir.sources.monthly_events import MonthlyEvents
from eventweir.sources.scratch import materialize, scratch_scope, get_scratch_root
from eventweir.sources.table import BatchId, IntegrityError, Table
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def create_key_value_df(spark, *rows):
    return create_df(spark, "k STRING, v INT", rows).coalesce(1)


def test_failed_or_rejected_write_preserves_existing_rows(spark, tmp_path):
    def reject_write(written_df):
        raise IntegrityError("refused")

    table = Table(spark, tmp_path)
    table.replace(create_key_value_df(spark, ("a", 1)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(
            spark.range(8).selectExpr(
                "'b' AS k", "IF(id < 7, 1, raise_error('broken')) AS v"
            )
        )
    with pytest.raises(IntegrityError):
        table.replace(create_key_value_df(spark, ("c", 3)), check=reject_write)
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [("a", 1)]


def test_writes_are_idempotent_per_batch_id(spark, tmp_path):
    for batch_number in range(2):
        Table(spark, tmp_path).append(
            create_key_value_df(spark, ("a", batch_number)),
            BatchId("stream", batch_number),
        )
    table = Table(spark, tmp_path)
    table.append(create_key_value_df(spark, ("ignored", 9)), BatchId("stream", 1))
    table.replace(create_key_value_df(spark, ("ignored", 9)), BatchId("stream", 1))
    table.append(create_key_value_df(spark, ("b", 0)), BatchId("another stream", 0))
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1), ("b", 0)]


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    table = DailyTable(spark, tmp_path, ["k"], "length(k) * 86400000L")
    table.upsert(
        create_key_value_df(spark, ("a", 1), ("bb", 1), ("cc", 1)), BatchId("stream", 0)
    )
    [unaffected_file] = tmp_path.glob("epoch_day=1/*/*.parquet")
    original_content = unaffected_file.read_bytes()
    # Corrupt the unaffected partition's file so that the upsert fails if it reads it.
    unaffected_file.write_bytes(b"not parquet")
    table.upsert(
        create_key_value_df(spark, ("bb", 0), ("ddd", 2)), BatchId("stream", 1)
    )
    unaffected_file.write_bytes(original_content)
    assert collect_sorted_rows(load_daily(spark, tmp_path)) == [
        ("a", 1),
        ("bb", 0),
        ("cc", 1),
        ("ddd", 2),
    ]


def test_writer_retains_only_recent_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("eventweir.sources.table._VERSIONS_KEPT_FOR_READERS", 2)
    writer = Table(spark, tmp_path)
    reader = Table(spark, tmp_path)
    writer.replace(create_key_value_df(spark, ("a", 0)))
    assert collect_sorted_rows(reader.read()) == [("a", 0)]
    for value in range(1, 5):
        writer.replace(create_key_value_df(spark, ("a", value)))
    assert (
        len(list(tmp_path.glob("_versions/*.json")))
        == len(list(tmp_path.glob("commit=*")))
        == 2
    )
    assert collect_sorted_rows(reader.read()) == [("a", 4)]


def test_schema_evolution_only_adds_columns(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(create_key_value_df(spark, ("a", 1)))
    table.append(create_df(spark, "note STRING, k STRING", [("new", "b")]))
    assert collect_sorted_rows(table.read()) == [("a", 1, None), ("b", None, "new")]
    with pytest.raises(ValueError, match="column v"):
        table.append(create_df(spark, "v STRING", [("text",)]))


def test_drop_partitions_deletes_only_directories_from_current_run(spark, tmp_path):
    Table(spark, tmp_path, partition_by="k").append(
        create_key_value_df(spark, ("old 1/*", 1), ("007", 2))
    )
    table = Table(spark, tmp_path, partition_by="k")
    table.append(create_key_value_df(spark, ("old 1/*", 3)))
    table.drop_partitions(lambda value: value == "old 1/*")
    [unreferenced_dir] = table.unused_folders()
    assert "commit=v0000000001" in unreferenced_dir
    assert collect_sorted_rows(table.read()) == [("007", 2)]


def test_materialized_files_remain_under_scratch_root_until_scope_exits(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(get_scratch_root(spark))
    assert not file.exists()


@pytest.fixture
def monthly(spark, tmp_path):
    december_ms = to_epoch_millis("2024-12-01")
    timestamps = [
        -1,
        december_ms - 1,
        *range(december_ms + 40, december_ms - 1, -1),
        to_epoch_millis("2025-01-01"),
    ]
    events_df = create_df(
        spark,
        "raw_events",
        [(f"e{n}", "ab"[n % 2], ts, "{}") for n, ts in enumerate(timestamps)],
    )
    return MonthlyEvents(spark, tmp_path).store(events_df)


def test_monthly_partition_expires_only_after_month_ends(monthly, tmp_path):
    original_files = set(monthly.table.read().inputFiles())
    monthly.expire(to_epoch_millis("2024-12-01") - 1)
    assert monthly.months().count() == 4
    for _ in range(2):
        monthly.expire(to_epoch_millis("2024-12-01"))
    assert collect_sorted_rows(monthly.months(), "event_month") == [
        ("2024-12",),
        ("2025-01",),
        ("invalid",),
    ]
    assert not list(tmp_path.glob("event_month=2024-11/*"))
    assert set(monthly.table.read().inputFiles()) < original_files


def test_lookups_prune_partitions_and_files_are_sorted(monthly, tmp_path):
    # Corrupt another month's files so that the lookup fails if that partition is not pruned.
    for file in tmp_path.glob("event_month=2025-01/*/*.parquet"):
        file.write_bytes(b"not parquet")
    result_df = monthly.find(
        "a", to_epoch_millis("2024-12-01"), to_epoch_millis("2024-12-02")
    )
    assert (result_df.count(), monthly.month("2024-12").count()) == (21, 41)
    assert "EqualTo(event_type,a)" in get_physical_plan(result_df)
    assert collect_sorted_rows(monthly.find(end_ms=0), "occurred_at") == [(-1,)]
    for file in tmp_path.glob("event_month=2024-12/*/*.parquet"):
        sort_keys = [
            (row["event_type"], row["occurred_at"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
