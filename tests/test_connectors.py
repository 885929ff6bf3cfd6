"""Topic and database connector tests that run without an external server."""

import hashlib
import sqlite3
from contextlib import closing, nullcontext

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from eventweir.jobs.storage import stream_database_sink
from eventweir.jobs.topic import republish_stored_events
from eventweir.sources import topics
from eventweir.sources.jdbc import DatabaseTable
from eventweir.sources.table import IntegrityError, load
from eventweir.streaming import sinks
from eventweir.streaming.runner import run_available_now
from eventweir.streaming.subscriptions import build_kafka_options, read_records
from tests.awkward_tables import write_tables
from tests.support import at, create_df, record, collect_sorted_rows

EVENT_SCHEMA = "event_id STRING, event_type STRING, occurred_at BIGINT, payload STRING"
CONFLICT_CASES = [
    ("ignore", {"a": 1, "a ": 3}),
    ("update", {"a": 2, "a ": 3}),
    ("error", {"a": 1}),
]


def encode_avro_frame(spark, *fields):
    """Encode a frame with schema ID 1 using the Avro library bundled with Spark."""
    output = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = spark._jvm.org.apache.avro.io.EncoderFactory.get().directBinaryEncoder(
        output, None
    )
    for field in fields:
        (encoder.writeString if isinstance(field, str) else encoder.writeLong)(field)
    return b"\0\0\0\0\1" + bytes(output.toByteArray())


def test_frames_match_avro_library_and_round_trip(spark):
    timestamps = [
        -(2**63),
        -8193,
        -65,
        -64,
        -1,
        0,
        63,
        64,
        1_739_045_340_000,
        2**62,
        2**63 - 1,
    ]
    events = [
        (f"{n:02}", "é" * n, timestamp, "🙂\0" * 40 * n**2)
        for n, timestamp in enumerate(timestamps)
    ]
    decoded_df = topics.decode(
        topics.encode(create_df(spark, EVENT_SCHEMA, events), topics.EVENT_LAYOUT),
        topics.EVENT_LAYOUT,
    )
    assert collect_sorted_rows(decoded_df, "decoded.*", "value") == [
        (*event, encode_avro_frame(spark, *event)) for event in events
    ]


def test_decode_reports_reason_for_each_corrupt_frame(spark):
    # The frames are deliberately corrupted for the test.
    valid_frame = bytes.fromhex("0000000001026104c3a9810100")
    malformed = [
        valid_frame + b"\0",
        valid_frame.replace(b"\xc3", b"\xff"),
        valid_frame[:5] + b"\x01",
        valid_frame[:5] + b"\xfe" * 9 + b"\x01",
    ]
    expected_reasons = {
        valid_frame: None,
        b"\1" + valid_frame[1:]: "wrong magic byte",
        b"\0\0\0\0\x63" + valid_frame[5:]: "unknown schema id",
        **dict.fromkeys([None, b"", valid_frame[:4]], "no frame"),
        **dict.fromkeys(
            [*malformed, *(valid_frame[:end] for end in range(5, len(valid_frame)))],
            "malformed record",
        ),
    }
    decoded_df = topics.decode(
        create_df(spark, "value BINARY", zip(expected_reasons)), topics.EVENT_LAYOUT
    )
    assert dict(collect_sorted_rows(decoded_df, "value", "reason")) == expected_reasons


@pytest.mark.parametrize("value_format", ["avro", "json"])
def test_events_and_trace_context_round_trip_through_messages(
    spark, tmp_path, value_format
):
    rows = [("a", "click", -1, '{ "é": 1.50 }', "trace"), ("b", "", 0, "", None)]
    messages_df = topics.encode(
        create_df(spark, f"{EVENT_SCHEMA}, traceparent STRING", rows),
        topics.EVENT_LAYOUT,
        value_format,
    )
    published_df = topics.TopicSink(spark, tmp_path).publish(messages_df)
    records_df = topics.as_records(
        topics.decode(published_df, topics.EVENT_LAYOUT, value_format)
    )
    assert records_df.dtypes == create_df(spark, "topic_records", []).dtypes
    assert (
        collect_sorted_rows(records_df, *topics.EVENT_LAYOUT.fields, "headers[0].value")
        == rows
    )


def test_stored_events_are_republished_to_their_topics_or_quarantined(spark, tmp_path):
    events = [("a", "é", -65, ""), ("b", "stray", 0, "")]
    event_types = [(1, "é", "old"), (2, "é", "events/new")]
    data_dir = write_tables(
        tmp_path / "data", {"raw_events": events, "event_types": event_types}
    )
    digest = hashlib.md5(bytes.fromhex("0000000001026104c3a9810100")).hexdigest()
    assert collect_sorted_rows(republish_stored_events(spark, data_dir, tmp_path)) == [
        ("a", "events/new", "61", 13, digest)
    ]
    assert collect_sorted_rows(load(spark, tmp_path / "quarantine"), "event_id") == [
        ("b",)
    ]


def test_kafka_options_include_brokers_topic_and_starting_offsets(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df.columns, options)),
    )
    topics.TopicSink(spark, "kafka://one:1,two:2/counts").publish(
        topics.encode(create_df(spark, EVENT_SCHEMA, []), topics.EVENT_LAYOUT)
    )
    expected_options = {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "one:1,two:2",
        "topic": "counts",
    }
    assert calls == [(["key", "value", "headers"], expected_options)]
    assert (
        build_kafka_options("one:1", "events", {0: 17})["startingOffsets"]
        == '{"events": {"0": 17}}'
    )


def test_latest_starting_offsets_persist_across_restarts(spark, tmp_path):
    source, sink, state = (f"{tmp_path}/{name}" for name in ("source", "sink", "state"))
    for offset in range(2):
        create_df(spark, "topic_records", [record(offset)]).write.mode(
            "append"
        ).parquet(source)
        run_available_now(
            sinks.redeliver(read_records(spark, source, state, "latest"), sink, state)
        )
    assert collect_sorted_rows(load(spark, sink), "record_offset") == [(1,)]


def write_twice(spark, table, on_conflict, expected_error):
    """Write two batches; the second has a duplicate key, a key that differs by a trailing space, and a new column."""
    table.write(create_df(spark, "k STRING, n INT", [("a", 1)]))
    with pytest.raises(expected_error) if on_conflict == "error" else nullcontext():
        table.write(
            create_df(
                spark,
                "k STRING, n INT, note STRING",
                [("a", 2), ("a ", 3, "é" * 50_000)],
            ),
            on_conflict,
        )


@pytest.mark.parametrize(("on_conflict", "expected"), CONFLICT_CASES)
def test_derby_write_creates_table_evolves_schema_and_enforces_unique_key(
    spark, tmp_path, on_conflict, expected
):
    table = DatabaseTable(
        spark, f"jdbc:derby:{tmp_path}/database;create=true", "counts", ["k"]
    )
    write_twice(spark, table, on_conflict, Py4JJavaError)
    stored_rows = collect_sorted_rows(table.read(), "k", "n", "length(note)")
    assert stored_rows == [
        (key, n, 50_000 if key == "a " else None) for key, n in expected.items()
    ]


@pytest.mark.parametrize(("on_conflict", "expected"), CONFLICT_CASES)
def test_postgres_write_handles_conflicts_and_drops_staging_table(
    spark, monkeypatch, on_conflict, expected
):
    """Use in-process DuckDB in place of a PostgreSQL connection, since it accepts the same SQL."""
    with duckdb.connect() as connection:

        def fake_stored_columns(table):
            return {
                name
                for name, in connection.sql(
                    "SELECT column_name FROM information_schema.columns"
                ).fetchall()
            }

        def fake_jdbc_write(writer, url, name, mode, properties):
            placeholders = ", ".join("?" * len(writer._df.columns))
            connection.executemany(
                f"INSERT INTO {name} VALUES ({placeholders})",
                collect_sorted_rows(writer._df),
            )

        monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
        monkeypatch.setattr(DatabaseTable, "_stored_columns", fake_stored_columns)
        monkeypatch.setattr(
            DatabaseTable,
            "_execute",
            lambda table, *sql: connection.execute(";".join(sql)),
        )
        table = DatabaseTable(spark, "jdbc:postgresql:unused", "counts", ["k"])
        write_twice(spark, table, on_conflict, duckdb.ConstraintException)
        assert dict(connection.sql("SELECT k, n FROM counts").fetchall()) == expected
        assert connection.sql("SHOW TABLES").fetchall() == [("counts",)]


def write_duplicate_deliveries(base_dir):
    """Write input tables with one event delivered twice and two updates to the same count."""
    records = [record(0, payload="é", source_dc="dc"), record(1, payload="later")]
    updates = [(n, at(n), "eu", "click", 0, 5 + n) for n in range(2)]
    return write_tables(
        base_dir / "data", {"topic_records": records, "count_updates": updates}
    )


def test_default_database_allows_external_connections_while_spark_runs(spark, tmp_path):
    data_dir = write_duplicate_deliveries(tmp_path)
    output_dir = tmp_path / "out"
    assert collect_sorted_rows(stream_database_sink(spark, data_dir, output_dir)) == [
        ("click", 1, 2, 1, 0, 1, 6)
    ]
    with closing(
        sqlite3.connect(output_dir / "database.sqlite")
    ) as connection, connection:
        assert connection.execute(
            "SELECT event_id, payload, created_at > 0 FROM events"
        ).fetchall() == [("e", "é", 1)]
        with pytest.raises(sqlite3.IntegrityError):
            connection.execute("INSERT INTO events (event_id) VALUES ('e')")
        connection.execute(
            "INSERT INTO events (event_id, event_type, payload) VALUES ('E', 'click', '{}')"
        )
    assert collect_sorted_rows(stream_database_sink(spark, data_dir, output_dir)) == [
        ("click", 2, 4, 1, 0, 1, 6)
    ]


def test_restarted_stream_reuses_existing_derby_database(spark, tmp_path):
    data_dir = write_duplicate_deliveries(tmp_path)
    output_dir = tmp_path / "out"
    stream_database_sink(
        spark, data_dir, output_dir, f"jdbc:derby:{output_dir}/database;create=true"
    )
    assert collect_sorted_rows(stream_database_sink(spark, data_dir, output_dir)) == [
        ("click", 1, 2, 1, 0, 1, 6)
    ]


@pytest.mark.parametrize(("on_conflict", "expected"), CONFLICT_CASES)
def test_sqlite_write_creates_table_evolves_schema_and_enforces_unique_key(
    spark, tmp_path, on_conflict, expected
):
    table = DatabaseTable(spark, f"sqlite:{tmp_path}/database", "counts", ["k"])
    write_twice(spark, table, on_conflict, IntegrityError)
    stored_rows = collect_sorted_rows(table.read(), "k", "n", "length(note)")
    assert stored_rows == [
        (key, n, 50_000 if key == "a " else None) for key, n in expected.items()
    ]


def test_sqlite_upsert_preserves_values_and_matches_null_keys(cramped_spark, tmp_path):
    schema = "k STRING, part BIGINT, n INT, share DOUBLE, flag BOOLEAN, seen TIMESTAMP"
    texts = [None, "", " ", "a", "A", "a\0", "a\0b", "1", "01", "🙂" * 9000]
    keys = [(text, part) for text in texts for part in (None, 0, 2**63 - 1)]
    table = DatabaseTable(
        cramped_spark, f"sqlite:{tmp_path}/odd ?#%20 name", "odd `name`", ["k", "part"]
    )
    for values in [(None, None, None, None), (-1, 0.1, True, at(0.000001))]:
        df = create_df(cramped_spark, schema, [(*key, *values) for key in keys])
        table.write(df, "update")
        assert table.read().dtypes == df.dtypes
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_sqlite_supports_parallel_tasks_and_retry_completes_partial_write(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    df = session.range(10_000).selectExpr("md5(string(id)) AS k", "id")
    table = DatabaseTable(session, f"sqlite:{tmp_path}/database", "events", ["k"])
    for batch_df in (df.where("id % 3 = 0"), df, df):
        table.write(batch_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
