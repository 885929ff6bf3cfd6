"""Governance jobs: registry validation, rule checks on stored events and drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions import json_text
from eventweir.functions.clock import DAY_MS
from eventweir.operators import governance, payloads
from eventweir.operators.claim_check import LARGE_PAYLOAD_BYTES
from eventweir.plans.registry import Registry
from eventweir.plans.rules import Rule, RuleChain
from eventweir.sources.files import read_document
from eventweir.sources.inputs import Inputs, read_for_parsing, read_table

STORED_EVENT_RULES = (
    Rule("too_large", 30, f"octet_length(payload) >= {LARGE_PAYLOAD_BYTES}"),
    Rule("trusted", 10, "event_type = 'heartbeat'", accepts=True),
    Rule("stale", 20, f"unix_millis(created_at) - {DAY_MS} > occurred_at"),
    Rule("not_object", 20, f"NOT {json_text.is_object('payload')}"),
)


def load_event_registry(spark: SparkSession, data: Inputs) -> DataFrame:
    """Validate the registry and list the active payload rules for each event type."""
    return governance.list_active_rules(Registry.load(spark, data))


def revalidate_stored_events(spark: SparkSession, data: Inputs) -> DataFrame:
    """Validate stored events against the current registry and return all rule violations."""
    return payloads.find_rule_violations(
        read_for_parsing(spark, data, "raw_events"), Registry.load(spark, data)
    )


def enrich_purchases(spark: SparkSession, data: Inputs) -> DataFrame:
    """Uppercase the currency in stored payment events, preserving the rest of the payload byte for byte."""
    return payloads.apply_processors(
        read_table(spark, data, "raw_events"), Registry.load(spark, data)
    )


def custom_rule_chain(
    spark: SparkSession, data: Inputs, more_rules: str | None = None
) -> DataFrame:
    """Accept or reject each stored event by the first matching rule. `more_rules` is a file with extra `rules`."""
    custom_rules = read_document(spark, more_rules)["rules"] if more_rules else []
    chain = RuleChain([*STORED_EVENT_RULES, *(Rule(**rule) for rule in custom_rules)])
    return chain.apply(read_table(spark, data, "raw_events")).select(
        "event_id", "decided_by", "accepted"
    )


def event_name_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Validate all event names in the topic, registry and catalog against the naming conventions."""
    tables = (
        read_table(spark, data, name)
        for name in ("topic_records", "event_types", "event_owners")
    )
    return governance.audit_names(*tables)


def registry_drift(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find event types that are registered but have no owner, or have an owner but aren't registered."""
    tables = (
        read_table(spark, data, name)
        for name in ("event_types", "event_owners", "raw_events")
    )
    return governance.find_unmatched_names(*tables)


def payload_field_drift(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile observed payload fields per event type to detect schema drift: renamed, retyped or undeclared fields."""
    return governance.profile_fields(
        read_for_parsing(spark, data, "topic_records"), Registry.load(spark, data)
    )
