"""Ingestion sinks: an event log partitioned by topic and a quarantine table for rejected requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import ingest
from eventweir.operators.firsts import drop_later_duplicates
from eventweir.operators.relational import without
from eventweir.session import run_concurrently
from eventweir.sources.inputs import REQUEST_ORDER
from eventweir.sources.table import Table

# Request IDs may collide across backlogs, so the key also includes the timestamp.
REQUEST_KEY = ["request_id", "received_at"]


class Publisher:
    """Writes a backlog of validated requests to the `topics` and `quarantine` tables under `output`.

    The event log also serves as the deduplication state: an ID counts as seen exactly when its event is published.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.topics = Table(spark, f"{output}/topics", partition_by="topic")
        self.quarantine = Table(spark, f"{output}/quarantine")

    def dispatch(self, validated_df: DataFrame) -> DataFrame:
        """Publish valid requests and quarantine rejected ones concurrently. Return the published events."""
        writes = (
            partial(write, validated_df) for write in (self.publish, self.set_aside)
        )
        return run_concurrently(validated_df.sparkSession, *writes)[0]

    def publish(self, validated_df: DataFrame) -> DataFrame:
        """Append the first valid event for each ID not already in the log, and return those events."""
        existing_df = self.topics.read_if_present()
        return self.topics.append(
            drop_later_duplicates(
                ingest.valid_events(validated_df),
                "event_id",
                REQUEST_ORDER,
                existing_df,
            )
        )

    def set_aside(self, validated_df: DataFrame) -> None:
        """Append rejected requests to the quarantine table, skipping those already quarantined."""
        self.quarantine.append(
            without(
                ingest.rejections(validated_df),
                self.quarantine.read_if_present(),
                REQUEST_KEY,
            )
        )
