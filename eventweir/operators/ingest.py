"""Convert raw HTTP requests to events: parse, look up, validate, enrich and build responses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions import json_text
from eventweir.functions.literals import quoted
from eventweir.operators.payloads import (
    PROCESSORS,
    UNREGISTERED,
    VIOLATIONS,
    Processors,
    with_fields,
    with_processed_payload,
)
from eventweir.operators.relational import compute_once, with_json_members
from eventweir.plans.registry import Registry
from eventweir.plans.rules import RequestRule
from eventweir.sources.inputs import EVENT_FIELDS

# Maximum request body size that the service accepts.
MAX_BODY_BYTES = 10 * 1024**2

REQUEST_FIELDS = (
    "request_id",
    "received_at",
    "client_ip",
    "http_method",
    "traceparent",
)
PUBLISHED_FIELDS = (
    "event_id",
    "request_id",
    "topic",
    "event_type",
    "occurred_at",
    "payload",
    "currency",
)
IS_VALID = "status IS NULL"

# Error messages, statuses and result codes that clients depend on, in validation order.
_TRANSPORT_RESPONSE = f"""CASE
    WHEN http_method != 'POST' THEN struct(405 AS status, 'method not allowed' AS error)
    WHEN coalesce(octet_length(body), 0) NOT BETWEEN 1 AND {MAX_BODY_BYTES}
        THEN struct(400 AS status, 'invalid payload' AS error) END"""
_ENVELOPE_ERROR = """CASE
    WHEN event_id IS NULL OR event_type IS NULL OR payload IS NULL THEN 'invalid payload structure'
    WHEN event_id = '' THEN 'event_id is required'
    WHEN event_type = '' THEN 'event_type is required' END"""
_RESULT_CODE = f"""CASE
    WHEN status = 202 THEN 'SUCCESS' WHEN status = 200 THEN 'DUPLICATE'
    WHEN error = '{UNREGISTERED}' THEN 'UNREGISTERED_TYPE' WHEN status = 422 THEN 'INVALID_PAYLOAD' END"""

_IS_PENDING = "_answer IS NULL"
_OCCURRED_AT = "IF(stated_time != 0, stated_time, unix_millis(received_at))"


def _parse_envelopes(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse `event_id`, `event_type`, `stated_time` and `payload` from the body; each is null if missing or invalid.

    String payloads are decoded. Other payloads keep their raw JSON text, as in `content`.
    """
    field_exprs = (
        json_text.member("_members", quoted(name)) + f" AS {name}"
        for name in EVENT_FIELDS
    )
    parsed = compute_once(
        with_json_members(requests, body_col, "_members"),
        f"struct({', '.join(field_exprs)})",
        "_sent",
    )
    return parsed.selectExpr(
        "* EXCEPT (_members, _sent)",
        f"{json_text.as_string('_sent.event_id')} AS event_id",
        f"{json_text.as_string('_sent.event_type')} AS event_type",
        f"{json_text.as_integer('_sent.occurred_at')} AS stated_time",
        f"IF(_sent.payload = '', NULL, coalesce({json_text.as_string('_sent.payload')}, _sent.payload)) AS payload",
        "_sent.payload AS content",
    )


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse each request into a typed envelope or an `error`. A missing event time defaults to `received_at`."""
    field_exprs = {
        "event_id": "event_id",
        "event_type": "event_type",
        "occurred_at": _OCCURRED_AT,
        "time_defaulted": "coalesce(stated_time, 0) = 0",
        "payload_kind": json_text.kind("content"),
        "payload": "payload",
    }
    validated = _parse_envelopes(requests).selectExpr(
        "*", f"{_ENVELOPE_ERROR} AS error"
    )
    return validated.selectExpr(
        "request_id",
        "error",
        *(
            f"IF(error IS NULL, {expr}, NULL) AS {name}"
            for name, expr in field_exprs.items()
        ),
    )


def validate_requests(
    requests: DataFrame,
    registry: Registry,
    processors: Processors = PROCESSORS,
    rules: Sequence[RequestRule] = (),
) -> DataFrame:
    """Run all stateless checks and custom `rules` in priority order on a batch or streaming DataFrame.

    Once a request has a response, its remaining checks are skipped. A rejected request has a `status` and
    `error` and keeps its `body`. A valid one has nulls there and carries its routed, enriched event instead.
    """

    def validate_envelope(rows: DataFrame) -> DataFrame:
        parsed = _parse_envelopes(
            rows.selectExpr("*", f"IF({_IS_PENDING}, body, NULL) AS admitted_body"),
            "admitted_body",
        )
        return _reject(
            parsed.selectExpr("*", f"{_OCCURRED_AT} AS occurred_at"), _ENVELOPE_ERROR
        )

    def look_up_event_type(rows: DataFrame) -> DataFrame:
        return _reject(
            registry.describe(rows), f"IF(topic IS NULL, '{UNREGISTERED}', NULL)"
        )

    def validate_payload(rows: DataFrame) -> DataFrame:
        with_error = compute_once(
            _with_needed_fields(rows),
            f"IF({_IS_PENDING}, get({VIOLATIONS}, 0).error, NULL)",
            "_broken",
        )
        return _reject(with_error, "_broken")

    def enrich_payload(rows: DataFrame) -> DataFrame:
        return with_processed_payload(rows, processors, _IS_PENDING).selectExpr(
            "* EXCEPT (payload)", "processed AS payload"
        )

    checks = [
        (10, validate_envelope),
        (20, look_up_event_type),
        (30, validate_payload),
        (40, enrich_payload),
    ]
    checks += [(rule.priority, partial(_apply_rule, rule=rule)) for rule in rules]
    validated = requests.selectExpr("*", f"{_TRANSPORT_RESPONSE} AS _answer")
    for _, check in sorted(checks, key=itemgetter(0)):
        validated = check(validated)
    body_expr = "IF(_answer.error IS NULL, NULL, body) AS body"
    event_cols = (*EVENT_FIELDS, "topic", "currency")
    return validated.selectExpr(*REQUEST_FIELDS, body_expr, "_answer.*", *event_cols)


def parse_custom_checks(config: Mapping) -> dict:
    """Build `validate_requests` kwargs from a config's `rules` and `processors`, including built-in processors."""
    rules = [RequestRule(**rule) for rule in config.get("rules", ())]
    return {
        "rules": rules,
        "processors": {**PROCESSORS, **config.get("processors", {})},
    }


def _with_needed_fields(rows: DataFrame) -> DataFrame:
    return with_fields(
        rows, wanted=f"{_IS_PENDING} AND (size(rules) > 0 OR processor != '')"
    )


def _set_response(
    rows: DataFrame, condition: str, status: int, error_expr: str
) -> DataFrame:
    response_expr = f"IF({condition}, named_struct('status', {status}, 'error', {error_expr}), NULL)"
    return rows.selectExpr(
        "* EXCEPT (_answer)", f"coalesce(_answer, {response_expr}) AS _answer"
    )


def _reject(rows: DataFrame, error_expr: str) -> DataFrame:
    return _set_response(rows, f"{error_expr} IS NOT NULL", 422, error_expr)


def _apply_rule(rows: DataFrame, rule: RequestRule) -> DataFrame:
    flagged = rows.selectExpr(
        "*", f"IF({_IS_PENDING}, ({rule.condition}) IS TRUE, false) AS _matches"
    )
    updated = flagged.withColumns(
        {
            name: F.expr(f"IF(_matches, {expr}, {name})")
            for name, expr in rule.rewrite.items()
        }
    )
    if "payload" in rule.rewrite and "fields" in rows.columns:
        updated = _with_needed_fields(updated.drop("fields"))
    if rule.status is not None:
        updated = _set_response(
            updated,
            "_matches",
            rule.status,
            quoted(rule.error) if rule.error else "string(NULL)",
        )
    return updated.drop("_matches")


def valid_events(validated: DataFrame) -> DataFrame:
    """Return events from valid requests, including duplicates, each with its request's trace context."""
    return validated.where(IS_VALID).selectExpr(
        *PUBLISHED_FIELDS, "received_at", "traceparent"
    )


def rejections(validated: DataFrame) -> DataFrame:
    """Return rejected requests in full so that they can be replayed."""
    return validated.where("error IS NOT NULL").selectExpr(
        *REQUEST_FIELDS, "body", "status", "error"
    )


def build_responses(validated: DataFrame, published: DataFrame) -> DataFrame:
    """Build each request's response: 202 if its event was published, 200 if a duplicate, otherwise its rejection."""
    accepted = published.selectExpr("request_id", "202 AS accepted")
    responses = validated.join(accepted, "request_id", "left").selectExpr(
        "request_id", "coalesce(status, accepted, 200) AS status", "error"
    )
    return responses.selectExpr(
        "request_id", "status", f"{_RESULT_CODE} AS result_code", "error"
    )
