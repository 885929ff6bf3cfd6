"""Payload validation against registry field rules, named payload processors and user ID extraction.

Functions here expect or add the column `fields`, the payload's top-level JSON members.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame

from eventweir.functions import json_text
from eventweir.functions.literals import is_one_of, quoted
from eventweir.functions.text import upper_case
from eventweir.operators.relational import compute_once, with_json_members
from eventweir.plans.registry import Registry

PURCHASE_PROCESSOR = "purchaseEnrichment"
UNREGISTERED = "unregistered event_type"

# A processor is a SQL expression over `payload`, `fields` and `currency` that returns the new
# payload. An event type's `custom_processor` selects one by name; pass an extended mapping to add your own.
Processors = Mapping[str, str]

_RAW_CURRENCY = json_text.member("fields", "'currency'")
_NORMALIZED_CURRENCY = json_text.encode_string("currency")
PROCESSORS: Processors = MappingProxyType(
    {
        PURCHASE_PROCESSOR: f"""IF(currency IS NULL OR {_NORMALIZED_CURRENCY} = {_RAW_CURRENCY}, payload,
            {json_text.replace_string("payload", "currency", _NORMALIZED_CURRENCY)})"""
    }
)

_RULE_FIELD_VALUE = json_text.member("fields", "rule.field")
_IS_VIOLATED = f"""IF({_RULE_FIELD_VALUE} = '', rule.required,
    IF(rule.max_length < octet_length({_RULE_FIELD_VALUE}), rule.max_length < {json_text.size_in_bytes(_RULE_FIELD_VALUE)}, false))"""
_VIOLATION_MESSAGE = f"""concat('payload.', rule.field,
    IF({_RULE_FIELD_VALUE} = '', ' is required', concat(' exceeds max length ', rule.max_length)))"""
# The rules that `fields` violates, in order, as (rule_no, error). An unregistered event type violates rule 0.
VIOLATIONS = f"""IF(topic IS NULL, array(named_struct('rule_no', 0, 'error', '{UNREGISTERED}')),
    transform(filter(rules, rule -> {_IS_VIOLATED}),
        rule -> named_struct('rule_no', rule.rule_no, 'error', {_VIOLATION_MESSAGE})))"""


def with_fields(events: DataFrame, wanted: str = "true") -> DataFrame:
    """Add `fields` for rows matching the `wanted` predicate. It is null unless the payload is a JSON object."""
    masked = events.selectExpr("*", f"IF({wanted}, payload, NULL) AS _wanted_payload")
    return with_json_members(masked, "_wanted_payload", "fields").drop(
        "_wanted_payload"
    )


def with_processed_payload(
    events: DataFrame, processors: Processors = PROCESSORS, wanted: str = "true"
) -> DataFrame:
    """Add the upper-case `currency` for purchases, and the output of the event type's processor as `processed`.

    An unknown or empty processor name leaves the payload unchanged.
    """
    currency = f"IF(processor = '{PURCHASE_PROCESSOR}', {upper_case(json_text.as_string(_RAW_CURRENCY))}, NULL)"
    branches = " ".join(
        f"WHEN processor = {quoted(name)} THEN {expr}"
        for name, expr in processors.items()
    )
    return events.selectExpr("*", f"{currency} AS currency").selectExpr(
        "*",
        f"CASE WHEN NOT ({wanted}) THEN NULL {branches} ELSE payload END AS processed",
    )


def with_user_id(records: DataFrame) -> DataFrame:
    """Extract `user_id` from the payload, dropping records where it is missing or not a string."""
    extracted = compute_once(
        with_fields(records), json_text.member("fields", "'user_id'"), "_user"
    ).drop("fields")
    valid_records = extracted.where(f"{json_text.kind('_user')} = 'string'")
    return valid_records.selectExpr(
        "* EXCEPT (_user)", f"{json_text.as_string('_user')} AS user_id"
    )


def find_rule_violations(events: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per event and violated rule. `is_first` marks the error that ingestion would report."""
    parsed = with_fields(registry.describe(events), wanted="size(rules) > 0")
    return parsed.selectExpr(
        "event_id", "event_type", f"posexplode({VIOLATIONS}) AS (place, broken)"
    ).selectExpr(
        "event_id",
        "broken.rule_no",
        "event_type",
        "broken.error",
        "place = 0 AS is_first",
    )


def apply_processors(
    events: DataFrame, registry: Registry, processors: Processors = PROCESSORS
) -> DataFrame:
    """Return events whose type has a processor, with the processed payload and a `changed` flag."""
    eligible = with_fields(
        registry.describe(events).where(is_one_of("processor", processors))
    )
    return with_processed_payload(eligible, processors).selectExpr(
        "event_id",
        "event_type",
        "processed AS payload",
        "currency",
        "processed != payload AS changed",
        f"fields IS NULL AND NOT {json_text.is_valid_json('payload')} AS is_broken",
    )
