"""Tests for validation, enrichment and publishing. All requests, including malformed ones, are synthetic."""

import json

import pytest

from eventweir.jobs.governance import custom_rule_chain, enrich_purchases
from eventweir.jobs.ingestion import (
    dead_letter_redrive,
    ingest_publish_events,
    ingest_request_outcomes,
    ingest_with_user_rules,
    parse_envelopes,
    stream_ingest_events,
)
from eventweir.operators.ingest import MAX_BODY_BYTES, validate_requests
from eventweir.operators.payloads import PROCESSORS
from eventweir.plans.registry import Registry, RegistryError
from eventweir.plans.rules import RequestRule, Rule, RuleChain
from eventweir.sources.publisher import Publisher
from tests.awkward_tables import event_types, write_tables
from tests.support import at, create_df, get_physical_plan, collect_sorted_rows

REGISTRY_YAML = """
event_types:
  - {name: heartbeat, topic: events.devices}
  - name: page_view
    topic: events.raw
    payload_validation: [{field: url, required: true, max_length: 2048}, {field: tags, max_length: 9}]
  - name: purchase
    topic: events.raw
    payload_validation: [{field: amount_cents, required: true}, {field: currency, max_length: 3}]
    custom_processor: purchaseEnrichment
"""


def body(event_id, event_type="heartbeat", payload=None, **fields):
    return json.dumps(
        {"event_id": event_id, "event_type": event_type, "payload": payload, **fields}
    )


def requests(bodies):
    return [
        (n, at(n), "10.0.0.1", "POST", f"trace-{n}", text)
        for n, text in enumerate(bodies)
    ]


@pytest.fixture
def inputs(spark, tmp_path):
    """Provide a function that writes the given tables and the registry YAML file and returns their paths."""

    def write_inputs(**tables):
        data_dir = write_tables(tmp_path / "data", tables)
        (tmp_path / "types.yaml").write_text(REGISTRY_YAML)
        return {name: f"{data_dir}/{name}.parquet" for name in tables} | {
            "event_types": f"{tmp_path}/types.yaml"
        }

    return write_inputs


def test_first_failed_check_determines_response(spark, inputs):
    max_size_body = body("largest").ljust(MAX_BODY_BYTES)
    cases = [
        (body("a", "page_view", {"path": "/"}), 422, "payload.url is required"),
        (body("a", "page_view", '{"url": "/"}'), 202, None),
        (body("a"), 200, None),
        (body("A"), 202, None),
        (body("b", "page_view", {"url": None}), 202, None),
        (
            body("c", "page_view", {"url": "é" * 1024, "tags": [1, "ééé"]}),
            422,
            "payload.tags exceeds max length 9",
        ),
        (body("c", "page_view", {"url": "é" * 1024, "tags": [1, 2, 3, 4]}), 202, None),
        (
            body("d", "page_view", {"url": "é" * 1025}),
            422,
            "payload.url exceeds max length 2048",
        ),
        (body("d", "page_view", [{"url": "/"}]), 422, "payload.url is required"),
        (
            body("d", "purchase", {"currency": "dollars"}),
            422,
            "payload.amount_cents is required",
        ),
        (
            body(
                "d",
                "purchase",
                '{"amount_cents": 1, "currency": "usd", "currency": "dollars"}',
            ),
            202,
            None,
        ),
        (body("e", "unheard_of"), 422, "unregistered event_type"),
        (body("", ""), 422, "event_id is required"),
        (body("e", ""), 422, "event_type is required"),
        (body(1), 422, "invalid payload structure"),
        (
            '{"event_id": "e", "event_type": "heartbeat"}',
            422,
            "invalid payload structure",
        ),
        ("not json{{", 422, "invalid payload structure"),
        (max_size_body, 202, None),
        (max_size_body + " ", 400, "invalid payload"),
        ("", 400, "invalid payload"),
        (None, 400, "invalid payload"),
    ]
    request_rows = [
        *requests(case[0] for case in cases),
        (99, at(0), "10.0.0.1", "GET", None, body("a")),
    ]
    outcomes_df = ingest_request_outcomes(spark, inputs(ingest_requests=request_rows))
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert collect_sorted_rows(outcomes_df, "request_id", "status", "error") == [
        *expected,
        (99, 405, "method not allowed"),
    ]


def test_events_are_published_once_by_topic_with_payload_preserved(
    spark, inputs, tmp_path
):
    payload = '{ "price": 1.50, "amount_cents": 1e2, "cart": {"currency": "eur"}, "currency": "usd", "price": 2 }'
    purchase = f'{{"event_id": "p", "event_type": "purchase", "occurred_at": 5, "payload": {payload}}}'
    input_paths = inputs(
        ingest_requests=requests(
            [purchase, body("h", occurred_at="7"), body("p"), "broken"]
        )
    )
    for _ in range(2):
        published_df = ingest_publish_events(spark, input_paths, tmp_path / "out")
    assert collect_sorted_rows(published_df) == [
        (
            "h",
            1,
            "events.devices",
            "heartbeat",
            int(at(1).timestamp()) * 1000,
            "null",
            None,
        ),
        ("p", 0, "events.raw", "purchase", 5, payload.replace("usd", "USD"), "USD"),
    ]
    publisher = Publisher(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(publisher.quarantine.read(), "body", "status") == [
        ("broken", 422)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/topics/topic=events.raw"), "traceparent"
    ) == [("trace-0",)]


def test_without_deduplication_every_valid_request_is_published(spark, inputs):
    input_paths = inputs(ingest_requests=requests([body("a"), body("a"), "broken"]))
    assert collect_sorted_rows(
        stream_ingest_events(spark, input_paths, deduplicate=False)
    ) == [("heartbeat", "events.devices", 2, 0)]


def test_redrive_recovers_catalogued_types_and_keeps_others_quarantined(
    spark, inputs, tmp_path
):
    bodies = [
        body("a", "owned"),
        body("a", "owned"),
        body("b", "owned"),
        body("c", "stray"),
        body("b"),
        "broken",
    ]
    input_paths = inputs(ingest_requests=requests(bodies), event_owners=[(1, "owned")])
    for _ in range(2):
        outcomes = collect_sorted_rows(
            dead_letter_redrive(spark, input_paths, tmp_path / "out"),
            "request_id",
            "outcome",
        )
        assert outcomes == [
            (0, "published"),
            (1, "duplicate"),
            (2, "duplicate"),
            (3, "unregistered"),
        ]
    publisher = Publisher(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(publisher.topics.read(), "event_id", "topic") == [
        ("a", "events.raw"),
        ("b", "events.devices"),
    ]
    assert collect_sorted_rows(publisher.quarantine.read(), "request_id") == [
        (3,),
        (5,),
    ]


def test_enrichment_changes_only_the_currency(spark, inputs):
    cases = [
        (
            '{"amount_cents": 1000, "currency": "usd"}',
            '{"amount_cents": 1000, "currency": "USD"}',
            "USD",
            True,
            False,
        ),
        ('{"currency":"USD" }', '{"currency":"USD" }', "USD", False, False),
        (
            '{"currency":"\\u0055\\u00e9\\"", "x":"\\u00e9"}',
            '{"currency":"UÉ\\"", "x":"\\u00e9"}',
            'UÉ"',
            True,
            False,
        ),
        (
            '{"currency":978,"currency":"usd"}',
            '{"currency":978,"currency":"usd"}',
            None,
            False,
            False,
        ),
        ('[{"currency":"usd"}]', '[{"currency":"usd"}]', None, False, False),
        ('{"currency":"usd"', '{"currency":"usd"', None, False, True),
    ]
    input_paths = inputs(
        raw_events=[(str(n), "purchase", 0, case[0]) for n, case in enumerate(cases)]
    )
    assert collect_sorted_rows(enrich_purchases(spark, input_paths)) == [
        (str(n), "purchase", *case[1:]) for n, case in enumerate(cases)
    ]


def test_parses_request_bodies_from_json_lines(spark, tmp_path):
    (tmp_path / "bodies.jsonl").write_text(
        "\n".join([body("a", occurred_at=5), "broken", body("a", occurred_at=0)])
    )
    parsed_df = parse_envelopes(spark, {"ingest_requests": f"{tmp_path}/bodies.jsonl"})
    expected = [(0, "a", False), (1, None, None), (2, "a", True)]
    assert (
        collect_sorted_rows(parsed_df, "request_id", "event_id", "time_defaulted")
        == expected
    )


@pytest.mark.parametrize(
    ("entry", "missing"),
    [({"name": "", "topic": "t"}, "name"), ({"name": "a"}, "topic")],
)
def test_registry_raises_on_invalid_entry_even_if_overridden(spark, entry, missing):
    with pytest.raises(RegistryError, match=f"entry 1 .* no {missing}"):
        Registry.from_document(
            spark, {"event_types": [entry, {"name": "a", "topic": "t"}]}
        )


def test_registry_too_large_to_inline_falls_back_to_equivalent_join(spark, monkeypatch):
    entries_df = create_df(spark, "event_types", event_types())
    events_df = create_df(
        spark,
        "event_type STRING",
        [("page_view",), ("heartbeat",), ("purchase",), ("stray",), (None,)],
    )
    inlined_df = Registry.from_entries(entries_df).describe(events_df)
    monkeypatch.setattr("eventweir.plans.registry.MAX_INLINE_TYPES", 3)
    joined_df = Registry.from_entries(entries_df).describe(events_df)
    assert "Join" in get_physical_plan(joined_df) and "Join" not in get_physical_plan(
        inlined_df
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(inlined_df)


def test_registry_resolves_processor_by_name(spark):
    entries = [
        {"name": name, "topic": "t", "custom_processor": name}
        for name in ("redact", "unknown")
    ]
    requests_df = create_df(
        spark,
        "ingest_requests",
        requests([body("a", "redact", "text"), body("b", "unknown", "text")]),
    )
    registry = Registry.from_document(spark, {"event_types": entries})
    validated_df = validate_requests(
        requests_df, registry, {**PROCESSORS, "redact": "'{}'"}
    )
    assert collect_sorted_rows(validated_df, "event_id", "payload") == [
        ("a", "{}"),
        ("b", "text"),
    ]


def test_user_rules_run_in_priority_order_with_builtin_checks(spark, inputs, tmp_path):
    one_day_ago_ms = int(at(-86_400).timestamp()) * 1000
    cases = [
        (
            body("a", " Page_VIEW ", {"url": "/"}, occurred_at=one_day_ago_ms),
            202,
            None,
            True,
            "page_view",
            "events.raw",
        ),
        (
            body("b", "page_view", {"url": "/"}, occurred_at=one_day_ago_ms),
            422,
            "event too old",
            False,
            None,
            None,
        ),
        (
            body("b", "page_view", {}, occurred_at=1),
            422,
            "payload.url is required",
            False,
            None,
            None,
        ),
        (body("b", "HEARTBEAT"), 202, None, False, None, None),
        (
            body("b", "page_view", {"url": "/"}),
            202,
            None,
            True,
            "page_view",
            "events.raw",
        ),
        (body("b", "page_view", {"url": "/"}), 200, None, False, None, None),
        (body("b", "heartbeat"), 202, None, False, None, None),
        (body("c", " "), 422, "unregistered event_type", False, None, None),
        (
            body("c", "heartbeat", occurred_at=-(2**63)),
            422,
            "event too old",
            False,
            None,
            None,
        ),
    ]
    input_paths = inputs(ingest_requests=requests(case[0] for case in cases))
    outcomes_df = ingest_with_user_rules(spark, input_paths, tmp_path / "out")
    assert collect_sorted_rows(outcomes_df) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    assert collect_sorted_rows(
        Publisher(spark, f"{tmp_path}/out").quarantine.read(), "request_id"
    ) == [(1,), (2,), (7,), (8,)]
    with pytest.raises(ValueError, match="before deduplication"):
        RequestRule("too late", 55, status=202)


def test_enrichment_uses_rewritten_payload(spark, inputs):
    rule = RequestRule(
        "rename", 35, rewrite={"payload": "replace(payload, 'ccy', 'currency')"}
    )
    requests_df = create_df(
        spark,
        "ingest_requests",
        requests([body("a", "purchase", {"amount_cents": 1, "ccy": "usd"})]),
    )
    validated_df = validate_requests(
        requests_df, Registry.load(spark, inputs()), rules=[rule]
    )
    assert collect_sorted_rows(validated_df, "payload") == [
        ('{"amount_cents": 1, "currency": "USD"}',)
    ]


def test_rules_run_by_priority_and_short_circuit_on_first_match(spark):
    expensive_rule = Rule(
        "costly", 30, "IF(id < 3, raise_error('reached'), boolean(NULL))"
    )
    chain = RuleChain([expensive_rule, Rule("early", 20, "id < 2")])
    chain.register(Rule("tied", 20, "id < 3")).register(
        Rule("trusted", 10, "id = 0", accepts=True)
    )
    expected = [
        (0, "trusted", True),
        (1, "early", False),
        (2, "tied", False),
        (3, None, True),
    ]
    assert collect_sorted_rows(chain.apply(spark.range(4))) == expected
    assert collect_sorted_rows(RuleChain().apply(spark.range(1))) == [(0, None, True)]
    with pytest.raises(ValueError, match="tied"):
        chain.register(Rule("tied", 1, "true"))


def test_rules_can_be_added_from_a_file(spark, inputs, tmp_path):
    rule = {"name": "no_tests", "priority": 1, "condition": "event_id LIKE 'test-%'"}
    (tmp_path / "rules.json").write_text(json.dumps({"rules": [rule]}))
    input_paths = inputs(
        raw_events=[("test-1", "heartbeat", 0, "{}"), ("real", "heartbeat", 0, "")]
    )
    decisions_df = custom_rule_chain(spark, input_paths, f"{tmp_path}/rules.json")
    assert collect_sorted_rows(decisions_df) == [
        ("real", "trusted", True),
        ("test-1", "no_tests", False),
    ]
