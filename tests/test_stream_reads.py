"""Check that streaming jobs avoid unnecessary micro-batch scans and still handle edge-case rows correctly."""

import pytest

from eventweir.jobs.ingestion import stream_requests_to_tables
from eventweir.sources.inputs import SCHEMAS
from eventweir.sources.jdbc import DatabaseTable
from eventweir.sources.scratch import materialize
from eventweir.sources.table import Table, load, get_or_create_table
from eventweir.streaming import sinks
from eventweir.streaming.runner import (
    run_available_now,
    foreach_batch,
    read_parquet_stream,
)
from eventweir.streaming.state import count_id_occurrences, deduplicate_events
from tests.awkward_tables import event_types, write_tables
from tests.support import at, create_df, record, collect_sorted_rows
from tests.test_ingestion import body

ID_SCHEMA = "event_id STRING"
ID_COUNTS_SCHEMA = "event_id STRING, claims BIGINT"
HEADERS = [{"name": "origin", "value": "web"}]
# Micro-batches in order: mixed valid and invalid records, empty, all invalid, all valid.
EDGE_CASE_BATCHES = [
    [
        record(0, payload=None, headers=HEADERS),
        *[record(1, payload="first")] * 2,
        record(2),
        record(3, event_id=""),
    ],
    [],
    [
        record(4, event_id=None),
        record(4, event_id=None),
        record(5, event_id="E", event_type="x" * 256),
    ],
    [record(6), record(7, event_id="E", payload=""), record(8, event_id="e ")],
]


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled and a 4 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    return session


@pytest.fixture
def read_for_dead_letters(monkeypatch):
    """Record the number of rows scanned by each dead-letter write."""
    scanned_row_counts = []
    original_append = Table.append

    def append_spy(table, rows, batch=None):
        if "reason" in rows.columns:
            scanned_row_counts.append(count_scanned_rows(rows))
        return original_append(table, rows, batch)

    monkeypatch.setattr(Table, "append", append_spy)
    return scanned_row_counts


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows scanned. Assumes a single scan and no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def make_request(request_id, *body_args, **fields):
    return (
        request_id,
        at(request_id),
        "10.0.0.1",
        "POST",
        None,
        body(*body_args, **fields),
    )


def process_edge_case_batches(spark, base_dir, job, sink):
    for batch in EDGE_CASE_BATCHES:
        create_df(spark, "topic_records", batch).coalesce(1).write.mode(
            "append"
        ).parquet(f"{base_dir}/source")
        source_df = read_parquet_stream(
            spark, f"{base_dir}/source", SCHEMAS["topic_records"]
        )
        run_available_now(
            job(
                source_df, sink, f"{base_dir}/state", dead_letters=f"{base_dir}/refused"
            )
        )


def assert_edge_case_batches_written(events_df, dead_letters_df):
    assert collect_sorted_rows(events_df, "event_id", "payload") == [
        ("", "{}"),
        ("E", ""),
        ("e", "first"),
        ("e ", "{}"),
    ]
    assert dead_letters_df.columns == [
        *create_df(events_df.sparkSession, "topic_records", []).columns,
        "reason",
    ]
    assert collect_sorted_rows(
        dead_letters_df, "record_offset", "reason", "headers[0].value"
    ) == [
        (0, "missing payload", "web"),
        (4, "missing event_id", None),
        (4, "missing event_id", None),
        (5, "event_type too long", None),
    ]


def test_counts_are_emitted_only_for_duplicate_or_marked_ids(spark, tmp_path):
    table = get_or_create_table(
        create_df(spark, ID_SCHEMA, [("held",), ("held, not sent",)]),
        tmp_path / "table",
    )
    marked_ids_table = get_or_create_table(
        create_df(spark, ID_SCHEMA, [("marked",), ("marked, not sent",)]),
        tmp_path / "marks",
    )
    output_batches = []
    for event_ids in (["once", "twice", "twice", "held", "marked"], ["once", "new"]):
        create_df(spark, ID_SCHEMA, zip(event_ids)).write.mode("append").parquet(
            f"{tmp_path}/source"
        )
        id_counts_df = count_id_occurrences(
            read_parquet_stream(spark, f"{tmp_path}/source", ID_SCHEMA),
            table,
            f"{tmp_path}/known",
            marked_ids_table,
        )
        run_available_now(
            foreach_batch(
                id_counts_df,
                f"{tmp_path}/state",
                lambda batch_df, _: output_batches.append(
                    collect_sorted_rows(batch_df)
                ),
            ).outputMode("update")
        )
    assert output_batches == [
        [("held", 2, False), ("marked", 1, True), ("twice", 2, False)],
        [("once", 2, False)],
    ]


def test_deduplication_scans_batch_once_and_uses_skew_join_for_hot_key(
    shuffling_spark, monkeypatch
):
    plans = []

    def materialize_spy(rows):
        plans.append(get_final_plan(rows))
        return materialize(rows)

    monkeypatch.setattr("eventweir.operators.firsts.materialize", materialize_spy)
    range_df = shuffling_spark.range(0, 20_000, 1, 8)
    events_df = materialize(
        range_df.selectExpr(
            "IF(id < 100, string(id), 'hot') AS event_id", "id AS n", "id AS _row"
        )
    )
    deduplicated_df = deduplicate_events(
        events_df,
        create_df(shuffling_spark, ID_COUNTS_SCHEMA, [("hot", 19_900), ("0", 2)]),
        ["n"],
    )
    assert collect_sorted_rows(deduplicated_df, "n") == [(n,) for n in range(1, 101)]
    (plan,) = plans
    assert plan.count("FileScan") == 1
    assert plan.count("SortMergeJoin(skew=true)") == 2
    # Two sorts per join and one for the final aggregate; the partial aggregate reuses the join's output ordering.
    assert plan.count(" Sort [") == 5


def test_deduplication_keeps_null_ids_and_removes_exact_duplicates(spark):
    event_rows = [
        (None, 0),
        (None, 0),
        ("", 2),
        ("", 1),
        ("same", 3),
        ("same", 3),
        ("old", 4),
        ("a", 5),
        ("a", None),
    ]
    events_df = create_df(
        spark,
        "event_id STRING, n BIGINT, _row BIGINT",
        [(*row, n) for n, row in enumerate(event_rows)],
    )
    id_counts_df = create_df(
        spark,
        ID_COUNTS_SCHEMA,
        [(None, 3), ("", 2), ("same", 2), ("old", 2), ("a", 2), ("not sent", 2)],
    )
    assert collect_sorted_rows(
        deduplicate_events(events_df, id_counts_df, ["n"]), "_row"
    ) == [(0,), (1,), (3,), (4,), (8,)]
    assert (
        collect_sorted_rows(deduplicate_events(events_df.limit(0), id_counts_df, ["n"]))
        == []
    )


def test_stream_routes_duplicate_existing_late_and_rejected_requests_exactly_once(
    either_spark, tmp_path
):
    request_rows = [
        make_request(0, "a", "unknown"),
        *[make_request(1, "a", occurred_at=120_000)] * 2,
        make_request(2, "stored", occurred_at=120_001),
        make_request(3, "late", occurred_at=1),
        make_request(4, "x" * 256, occurred_at=180_000),
        (5, at(5), "10.0.0.1", "POST", None, None),
        make_request(6, "a", occurred_at=600_000),
        make_request(7, "also late", occurred_at=120_002),
        make_request(8, "stored", occurred_at=180_001),
    ]
    tables = {
        "ingest_requests": request_rows,
        "event_types": event_types(),
        "raw_events": [("stored", "click", 0, "{}")],
    }
    counts_df = stream_requests_to_tables(
        either_spark, write_tables(tmp_path / "data", tables), tmp_path
    )
    window_counts = collect_sorted_rows(
        counts_df, "window_start", "event_count", "late_count", "inserted_count"
    )
    assert window_counts == [(0, 0, 1, 1), (120_000, 2, 1, 2), (180_000, 1, 0, 0)]
    for table, request_ids in {
        "topics": [1, 2, 3, 4, 7],
        "quarantine": [0, 5],
        "dead_letters": [4],
    }.items():
        assert collect_sorted_rows(
            load(either_spark, tmp_path / "sink" / table), "request_id"
        ) == list(zip(request_ids))


def test_database_sink_scans_only_invalid_records_for_dead_letters(
    spark, tmp_path, read_for_dead_letters
):
    url = f"sqlite:{tmp_path}/database"
    process_edge_case_batches(spark, tmp_path, sinks.database_event_sink, url)
    events_table = DatabaseTable(spark, url, "events", ["event_id"])
    assert_edge_case_batches_written(
        events_table.read(), load(spark, tmp_path / "refused")
    )
    assert read_for_dead_letters == [1, 0, 3, 0]


def test_event_sink_scans_only_invalid_records_for_dead_letters(
    spark, tmp_path, read_for_dead_letters
):
    process_edge_case_batches(spark, tmp_path, sinks.event_sink, f"{tmp_path}/sink")
    assert_edge_case_batches_written(
        load(spark, tmp_path / "sink"), load(spark, tmp_path / "refused")
    )
    assert read_for_dead_letters == [1, 0, 3, 0]


def test_partitioned_materialize_preserves_rows_and_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.set(config_key, "1")
    df = create_df(
        session, "flag BOOLEAN, n INT", [(True, 1), (False, 2), (None, 3), (True, 1)]
    )
    assert collect_sorted_rows(materialize(df, split_by="flag")) == collect_sorted_rows(
        df
    )
    assert session.conf.get(config_key) == "1"
