"""Batch and streaming ingestion jobs that validate requests and publish them as events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.config import load_config
from eventweir.operators import ingest, windows
from eventweir.operators.payloads import PROCESSORS, UNREGISTERED, Processors
from eventweir.operators.relational import first_per_key
from eventweir.plans.registry import Registry
from eventweir.sources.daily_table import load_daily
from eventweir.sources.inputs import REQUEST_ORDER, Inputs, read_requests, read_table
from eventweir.sources.publisher import REQUEST_KEY, Publisher
from eventweir.sources.scratch import materialize, resolve_output_path, scratch_scope
from eventweir.sources.table import load, get_or_create_table
from eventweir.streaming import ingestion
from eventweir.streaming.runner import replay_to_sink


def parse_envelopes(spark: SparkSession, data: Inputs) -> DataFrame:
    """Parse each request body into typed event fields, or report its parse error."""
    return ingest.parse_bodies(read_requests(spark, data))


def ingest_request_outcomes(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Compute the response the service would return for each request, and quarantine rejected requests."""
    registry = Registry.load(spark, data)
    validated = materialize(
        ingest.validate_requests(read_requests(spark, data), registry).drop(
            "payload", "currency"
        )
    )
    Publisher(spark, resolve_output_path(spark, output)).set_aside(validated)
    valid_requests = validated.where("error IS NULL").select(
        "event_id", "request_id", "received_at"
    )
    return ingest.build_responses(
        validated, first_per_key(valid_requests, ["event_id"], REQUEST_ORDER)
    )


def _ingest(validated: DataFrame, output: str | None) -> Publisher:
    publisher = Publisher(
        validated.sparkSession, resolve_output_path(validated.sparkSession, output)
    )
    with scratch_scope(validated.sparkSession):
        publisher.dispatch(materialize(validated))
    return publisher


def ingest_publish_events(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    processors: Processors = PROCESSORS,
) -> DataFrame:
    """Validate, enrich and publish a request backlog. Reruns are idempotent: each event id is published once."""
    validated = ingest.validate_requests(
        read_requests(spark, data), Registry.load(spark, data), processors
    )
    publisher = _ingest(validated, output)
    return publisher.topics.read().selectExpr(*ingest.PUBLISHED_FIELDS)


def ingest_with_user_rules(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    rules: str | None = None,
) -> DataFrame:
    """Publish a backlog with extra `rules` and `processors` from a config file, and return each request's response."""
    custom_checks = ingest.parse_custom_checks(
        load_config(spark, rules, "request_rules.json")
    )
    validated = materialize(
        ingest.validate_requests(
            read_requests(spark, data), Registry.load(spark, data), **custom_checks
        )
    )
    published = Publisher(spark, resolve_output_path(spark, output)).dispatch(validated)
    routes = published.select("request_id", "event_type", "topic")
    return (
        validated.select("request_id", "status", "error")
        .join(routes, "request_id", "left")
        .selectExpr(
            "request_id",
            "coalesce(status, IF(topic IS NULL, 200, 202)) AS status",
            "error",
            "topic IS NOT NULL AS published",
            "event_type",
            "topic",
        )
    )


def dead_letter_redrive(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Ingest, register missing event types from the catalog, and reprocess requests rejected as unregistered.

    Requests that resolve to 'published' or 'duplicate' are removed from the quarantine table.
    """
    registry = Registry.load(spark, data)
    publisher = _ingest(
        ingest.validate_requests(read_requests(spark, data), registry), output
    )
    quarantined = publisher.quarantine.read()
    retryable = quarantined.where(f"error = '{UNREGISTERED}'").drop("status", "error")
    revalidated = materialize(
        ingest.validate_requests(
            retryable, registry.extended(read_table(spark, data, "event_owners"))
        )
    )
    publisher.publish(revalidated)
    recovered = publisher.topics.read().selectExpr(
        *REQUEST_KEY, "'published' AS recovery"
    )
    publisher.quarantine.replace(
        quarantined.join(revalidated.where("error IS NULL"), REQUEST_KEY, "left_anti")
    )
    return revalidated.join(recovered, REQUEST_KEY, "left").selectExpr(
        "request_id",
        "event_id",
        "event_type",
        "IF(error IS NULL, coalesce(recovery, 'duplicate'), 'unregistered') AS outcome",
    )


def request_window_counts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count on-time events per type and minute from raw requests in one batch, without writing output tables."""
    validated = ingest.validate_requests(
        read_requests(spark, data), Registry.load(spark, data)
    )
    events = ingest.valid_events(validated).select(
        "event_id", "event_type", "occurred_at", "received_at", "request_id"
    )
    return windows.count_on_time(
        materialize(first_per_key(events, ["event_id"], REQUEST_ORDER)), REQUEST_ORDER
    )


def stream_ingest_events(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Replay the backlog through streaming ingestion and return published and duplicate counts per event type."""
    options = {"registry": Registry.load(spark, data), "deduplicate": deduplicate}
    sink = replay_to_sink(
        read_requests(spark, data),
        REQUEST_ORDER[0],
        output,
        ingestion.ingest_requests,
        **options,
    )
    return load(spark, f"{sink}/tallies")


def stream_requests_to_tables(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the backlog end to end into a copy of the event table and a count table, and return the counts."""
    registry = Registry.load(spark, data)
    output_path = resolve_output_path(spark, output)
    get_or_create_table(
        read_table(spark, data, "raw_events"), f"{output_path}/sink/events"
    )
    requests = read_requests(spark, data)
    sink = replay_to_sink(
        requests,
        REQUEST_ORDER[0],
        output_path,
        ingestion.requests_to_tables,
        registry=registry,
    )
    return load_daily(spark, f"{sink}/counts")
