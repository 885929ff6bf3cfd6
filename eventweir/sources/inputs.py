"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventweir.sources.files import Folder
from eventweir.sources.table import VERSIONS_DIR, load

# A directory containing NAME.parquet for each table, or a mapping from table name to path.
Inputs = str | Mapping[str, str]

_MIN_BYTES_PER_TASK = 192 * 1024
_BYTES_PER_SPLIT = 8 * 1024**2
_NAME_VALUE_SCHEMA = "ARRAY<STRUCT<name: STRING, value: STRING>>"

SCHEMAS = {
    "ingest_requests": """request_id BIGINT, received_at TIMESTAMP, client_ip STRING, http_method STRING,
        traceparent STRING, body STRING""",
    "event_types": """entry_no BIGINT, name STRING, topic STRING,
        payload_validation ARRAY<STRUCT<field: STRING, required: BOOLEAN, max_length: INT>>,
        custom_processor STRING""",
    "event_owners": "entry_no BIGINT, name STRING, version STRING, owner_team STRING, description STRING",
    "topic_records": f"""partition_id BIGINT, record_offset BIGINT, appended_at TIMESTAMP, headers {_NAME_VALUE_SCHEMA},
        schema_version INT, event_id STRING, event_type STRING, occurred_at BIGINT, payload STRING,
        source_dc STRING, source_region STRING""",
    "raw_events": "event_id STRING, event_type STRING, occurred_at BIGINT, payload STRING, created_at TIMESTAMP",
    "count_updates": """update_id BIGINT, produced_at TIMESTAMP, region_name STRING, event_type STRING,
        window_start BIGINT, event_count BIGINT""",
    "offset_commits": """commit_id BIGINT, committed_at TIMESTAMP, consumer_group STRING, partition_id BIGINT,
        committed_offset BIGINT""",
    "access_logs": """log_id BIGINT, started_at TIMESTAMP, entrypoint STRING, service STRING, client_ip STRING,
        request_path STRING, status_code INT, duration_us BIGINT, bytes_in BIGINT, bytes_out BIGINT,
        auth_ok BOOLEAN, network_error STRING, trace_id STRING""",
    "metric_samples": f"metric STRING, labels {_NAME_VALUE_SCHEMA}, scraped_at TIMESTAMP, sample_value DOUBLE",
    "trace_spans": """trace_id STRING, span_id STRING, parent_id STRING, service STRING, span_name STRING,
        start_us BIGINT, duration_us BIGINT, is_error BOOLEAN""",
    "load_samples": """sample_id BIGINT, run_id BIGINT, scenario STRING, sent_at TIMESTAMP, virtual_users INT,
        bytes_sent BIGINT, status_code INT, duration_us BIGINT""",
    "log_lines": "file_id BIGINT, line_no BIGINT, kind STRING, line_text STRING",
}

# Tables are unordered, so operators take the arrival order as a list of integer sort expressions.
REQUEST_ORDER = ("unix_micros(received_at)", "request_id")
RECORD_ORDER = ("unix_micros(appended_at)", "partition_id", "record_offset")
UPDATE_ORDER = ("unix_micros(produced_at)", "update_id")
COMMIT_ORDER = ("unix_micros(committed_at)", "commit_id")

RECORD_POSITION = ("appended_at", "partition_id", "record_offset")
EVENT_FIELDS = ("event_id", "event_type", "occurred_at", "payload")


def resolve_input_path(inputs: Inputs, table: str) -> str:
    """Return the path of an input table."""
    if not isinstance(inputs, Mapping):
        return f"{inputs}/{table}.parquet"
    if table not in inputs:
        raise ValueError(f"no location was given for the table {table!r}")
    return inputs[table]


def read_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_rows(spark, resolve_input_path(inputs, table), SCHEMAS[table])


def read_rows(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read plain Parquet files or the latest version of another job's output table. Missing columns are null."""
    if Folder(spark, path).has(VERSIONS_DIR):
        return (
            load(spark, path).to(StructType.fromDDL(schema))
            if schema
            else load(spark, path)
        )
    return (spark.read.schema(schema) if schema else spark.read).parquet(str(path))


def read_for_parsing(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read an input table for expensive per-row processing; see `repartition_small_input`."""
    return repartition_small_input(
        read_table(spark, inputs, table), resolve_input_path(inputs, table)
    )


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` for parallelism if the input at `path` is too small to yield one split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = Folder(df.sparkSession, path).size_bytes()
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _BYTES_PER_SPLIT
        else df
    )


def read_body_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as one POST request per line, using the file modification time as `received_at`."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS request_id",
        "_metadata.file_modification_time AS received_at",
        "'' AS client_ip",
        "'POST' AS http_method",
        "CAST(NULL AS STRING) AS traceparent",
        "value AS body",
    )


def read_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the request backlog from a table, or from text files if the path ends in .jsonl or .txt."""
    path = resolve_input_path(inputs, "ingest_requests")
    if path.endswith((".jsonl", ".txt")):
        return read_body_lines(spark, path)
    return read_for_parsing(spark, inputs, "ingest_requests")
