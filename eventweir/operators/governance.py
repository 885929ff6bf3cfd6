"""Consistency checks across the registry, the ownership catalogue and observed traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.functions import json_text
from eventweir.functions.literals import is_one_of
from eventweir.operators.payloads import PROCESSORS, Processors, with_fields
from eventweir.operators.relational import union_by_name, summarize
from eventweir.plans.registry import Registry


def list_active_rules(
    registry: Registry, processors: Processors = PROCESSORS
) -> DataFrame:
    """Return one row per event type and rule. A type without rules gets a single row with `rule_no` 0."""
    return registry.types.selectExpr("*", "inline_outer(rules)").selectExpr(
        "event_type AS name",
        "coalesce(rule_no, 0) AS rule_no",
        "topic",
        "field",
        "required",
        "max_length",
        f"IF({is_one_of('processor', processors)}, processor, NULL) AS processor",
    )


def audit_names(
    records: DataFrame, registry_entries: DataFrame, owners: DataFrame
) -> DataFrame:
    """Check that each observed or declared event name is snake case, catalogued and not prefixed with 'event_'."""
    names = union_by_name(
        [
            records.selectExpr("event_type AS name", "'traffic' AS origin"),
            registry_entries.selectExpr("name", "'registry' AS origin"),
            owners.selectExpr("name", "'catalogue' AS origin"),
        ]
    )
    return summarize(
        names.where("name IS NOT NULL"),
        ["name"],
        "count_if(origin = 'traffic') AS records",
        r"name RLIKE r'\A[a-z0-9_]+\z' AS snake_case",
        "startswith(name, 'event_') AS redundant_prefix",
        "bool_or(origin = 'catalogue') AS catalogued",
    ).selectExpr("*", "snake_case AND catalogued AND NOT redundant_prefix AS compliant")


def find_unmatched_names(
    registry_entries: DataFrame, owners: DataFrame, events: DataFrame
) -> DataFrame:
    """Return names found only in the registry or only in the catalogue, with their stored event counts."""
    registered = summarize(
        registry_entries,
        ["name"],
        "max_by(topic, entry_no) AS topic",
        "'registry_only' AS registered",
    )
    catalogued = summarize(
        owners.where("name IS NOT NULL"),
        ["name"],
        "max_by(owner_team, entry_no) AS owner_team",
        "'catalogue_only' AS catalogued",
    )
    event_counts = summarize(events, ["event_type AS name"], "count(*) AS stored")
    unmatched = registered.join(catalogued, "name", "full").where(
        "registered IS NULL OR catalogued IS NULL"
    )
    return unmatched.join(event_counts, "name", "left").selectExpr(
        "name",
        "coalesce(registered, catalogued) AS side",
        "topic",
        "owner_team",
        "coalesce(stored, 0) AS stored_events",
    )


def profile_fields(records: DataFrame, registry: Registry) -> DataFrame:
    """Profile top-level payload fields by event type and JSON type: count, first/last seen and rule coverage."""
    payload_fields = with_fields(records.where("event_type IS NOT NULL")).selectExpr(
        "event_type",
        "appended_at",
        f"inline({json_text.distinct_members('fields')}) AS (field, place, value)",
    )
    profile = summarize(
        payload_fields,
        ["event_type", "field", f"{json_text.kind('value')} AS json_kind"],
        "count(*) AS records",
        "min(appended_at) AS first_seen",
        "max(appended_at) AS last_seen",
    )
    return registry.describe(profile).selectExpr(
        *profile.columns,
        "coalesce(array_contains(rules.field, field), false) AS declared",
    )
