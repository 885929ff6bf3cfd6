"""Streaming readers for Kafka and file-backed topics, with configurable starting offsets."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions.literals import constant
from eventweir.operators.relational import summarize
from eventweir.sources import topics
from eventweir.sources.files import Folder
from eventweir.sources.inputs import SCHEMAS
from eventweir.streaming.runner import read_parquet_stream

# 'earliest', 'latest', or a starting offset per partition. Only applies when a stream first starts.
StartPosition = str | Mapping[int | str, int]


def read_messages(
    spark: SparkSession,
    source: str,
    state: str,
    start: StartPosition = "earliest",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw messages from a Kafka topic or file-backed log. `state` is the stream's state directory."""
    if broker := topics.parse_broker_location(source):
        return spark.readStream.load(
            format="kafka", **build_kafka_options(*broker, start)
        )
    messages = read_parquet_stream(
        spark, source, topics.MESSAGE_SCHEMA, files_per_batch
    )
    return _filter_from_start(messages, source, state, start, "partition", "offset")


def read_records(
    spark: SparkSession,
    source: str,
    state: str,
    start: StartPosition = "earliest",
    files_per_batch: int | None = None,
    value_format: str = "avro",
) -> DataFrame:
    """Stream topic records by decoding a Kafka topic or reading a directory of already decoded records."""
    if topics.parse_broker_location(source):
        return topics.as_records(
            topics.decode(
                read_messages(spark, source, state, start),
                topics.EVENT_LAYOUT,
                value_format,
            )
        )
    records = read_parquet_stream(
        spark, source, SCHEMAS["topic_records"], files_per_batch
    )
    return _filter_from_start(
        records, source, state, start, "partition_id", "record_offset"
    )


def build_kafka_options(
    servers: str, topic: str, start: StartPosition
) -> dict[str, str]:
    offsets = start if isinstance(start, str) else json.dumps({topic: dict(start)})
    subscription = {
        "subscribe": topic,
        "startingOffsets": offsets,
        "includeHeaders": "true",
    }
    return {"kafka.bootstrap.servers": servers, **subscription}


def _filter_from_start(
    df: DataFrame,
    source: str,
    state: str,
    start: StartPosition,
    partition_column: str,
    offset_column: str,
) -> DataFrame:
    """Filter out rows before the starting offsets. Partitions without a starting offset are read in full."""

    def resolve_start_offsets() -> str:
        if start == "latest":
            existing_df = df.sparkSession.read.schema(df.schema).parquet(
                source, recursiveFileLookup=True
            )
            return json.dumps(
                dict(
                    summarize(
                        existing_df, [partition_column], f"max({offset_column}) + 1"
                    ).collect()
                )
            )
        return json.dumps({} if start == "earliest" else dict(start))

    if isinstance(start, str) and start not in ("earliest", "latest"):
        raise ValueError(
            f"a stream starts at 'earliest', 'latest' or given offsets, not at {start!r}"
        )
    start_offsets = json.loads(
        Folder(df.sparkSession, state).settled("first-offsets", resolve_start_offsets)
    )
    start_offset_expr = (
        f"{constant(start_offsets, 'MAP<STRING, BIGINT>')}[string({partition_column})]"
    )
    return (
        df.where(f"coalesce({offset_column} >= {start_offset_expr}, true)")
        if start_offsets
        else df
    )
