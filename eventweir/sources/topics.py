"""Serialization and publishing of event and count messages, for Kafka topics and file-backed logs.

A location is either `kafka://SERVERS/TOPIC`, which requires the `spark-sql-kafka` package, or a log
directory of Parquet files with the Kafka source's columns. Values are framed Avro or JSON.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions import wire
from eventweir.operators.relational import compute_once, last_per_key
from eventweir.sources.table import BatchId, Table

MESSAGE_SCHEMA = """key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP,
    headers ARRAY<STRUCT<key: STRING, value: BINARY>>"""
_KAFKA_SCHEME = "kafka://"
_ROW_NUMBER_BITS = 33


class MessageLayout(NamedTuple):
    """Schema of a topic's values. The first field is also the message key; `optional` fields are JSON-only."""

    schema_id: int
    fields: wire.Fields
    optional: wire.Fields = {}


# Wire schemas for event and count messages.
EVENT_LAYOUT = MessageLayout(
    1,
    {
        "event_id": "STRING",
        "event_type": "STRING",
        "occurred_at": "BIGINT",
        "payload": "STRING",
    },
    {"schema_version": "INT", "source_dc": "STRING", "source_region": "STRING"},
)
COUNT_LAYOUT = MessageLayout(
    2, {"event_type": "STRING", "window_start": "BIGINT", "count": "BIGINT"}
)


def parse_broker_location(location: str) -> tuple[str, str] | None:
    """Parse a Kafka location into (bootstrap servers, topic). Return None for a file-backed log."""
    servers, _, topic = str(location).removeprefix(_KAFKA_SCHEME).partition("/")
    return (servers, topic) if str(location).startswith(_KAFKA_SCHEME) else None


def encode(
    df: DataFrame, layout: MessageLayout, value_format: str = "avro"
) -> DataFrame:
    """Add serialized `key`, `value` and `headers` columns. The headers propagate `traceparent` when present."""
    json_expr = f"binary(to_json(struct({', '.join(layout.fields)})))"
    value = (
        wire.encode_frame(layout.fields, layout.schema_id)
        if _is_avro(value_format)
        else json_expr
    )
    trace_expr = "traceparent" if "traceparent" in df.columns else "string(NULL)"
    headers = f"IF({trace_expr} IS NULL, NULL, array(named_struct('key', 'traceparent', 'value', binary({trace_expr}))))"
    key_column = next(iter(layout.fields))
    return df.selectExpr(
        "*",
        f"binary({key_column}) AS key",
        f"{value} AS value",
        f"{headers} AS headers",
    )


def decode(
    messages: DataFrame, layout: MessageLayout, value_format: str = "avro"
) -> DataFrame:
    """Deserialize `value` into a `decoded` struct, and set `reason` for messages that fail to decode."""
    if _is_avro(value_format):
        error_expr = wire.header_error("value", layout.schema_id)
        record_expr = f"IF({error_expr} IS NULL, {wire.decode_frame('value', layout.fields)}, NULL)"
    else:
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**layout.fields, **layout.optional}.items()
        )
        error_expr = "NULL"
        record_expr = f"from_json(string(value), '{schema}')"
    is_incomplete = " OR ".join(f"decoded.{name} IS NULL" for name in layout.fields)
    reason_expr = f"IF({is_incomplete}, coalesce({error_expr}, 'malformed record'), NULL) AS reason"
    return compute_once(messages, record_expr, "decoded").selectExpr("*", reason_expr)


def as_records(decoded: DataFrame) -> DataFrame:
    """Flatten decoded events into the topic record schema, filling missing fields with null."""
    field_names = decoded.schema["decoded"].dataType.names
    version_expr, *source_exprs = (
        f"decoded.{name}" if name in field_names else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in EVENT_LAYOUT.optional.items()
    )
    return decoded.selectExpr(
        "bigint(partition) AS partition_id",
        "offset AS record_offset",
        "timestamp AS appended_at",
        "transform(headers, header -> named_struct('name', header.key, 'value', string(header.value))) AS headers",
        version_expr,
        *(f"decoded.{name}" for name in EVENT_LAYOUT.fields),
        *source_exprs,
    )


def latest_messages(
    messages: DataFrame,
    layout: MessageLayout,
    key: list[str],
    value_format: str = "avro",
) -> DataFrame:
    """Return the decoded fields and raw `value` of the latest message per `key`, a list of decoded field names."""
    decoded = decode(messages, layout, value_format).select(
        "decoded.*", "value", "offset"
    )
    return last_per_key(decoded, key, ["offset"]).drop("offset")


class TopicSink:
    """Publishes messages to Kafka or a file-backed log, routing them by the `topic` column if there is one.

    Log writes are exactly-once per micro-batch. Kafka writes are at-least-once: a crash may resend a batch.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._log = None

    def publish(
        self, messages: DataFrame, batch_id: BatchId | None = None
    ) -> DataFrame:
        """Publish the output of `encode` and return it. For a file-backed log, the result reads the written files."""
        routing_columns = ["topic"] if "topic" in messages.columns else []
        outgoing = messages.select("key", "value", "headers", *routing_columns)
        if broker := parse_broker_location(self._location):
            servers, topic = broker
            options = {"kafka.bootstrap.servers": servers} | (
                {"topic": topic} if topic else {}
            )
            outgoing.write.save(format="kafka", mode="append", **options)
            return outgoing
        self._log = self._log or Table(self._spark, self._location, *routing_columns)
        # Each task writes one partition, whose offsets increase monotonically across rows and commits.
        row_number = f"monotonically_increasing_id() % {2**_ROW_NUMBER_BITS}"
        offset = f"{self._log.commits() << _ROW_NUMBER_BITS}L + {row_number} AS offset"
        log_records = outgoing.selectExpr(
            "*", "spark_partition_id() AS partition", offset, "now() AS timestamp"
        )
        return self._log.append(log_records, batch_id)


def _is_avro(value_format: str) -> bool:
    if value_format not in ("avro", "json"):
        raise ValueError(f"values are 'avro' or 'json', not {value_format!r}")
    return value_format == "avro"
