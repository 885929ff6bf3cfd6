"""Edge-case tests for scalar functions."""

import hashlib
from bisect import bisect_left
from datetime import UTC, datetime
from decimal import Decimal

from eventweir.functions import clock, hashing, literals, units, web
from eventweir.functions.text import upper_case
from tests.support import evaluate


def assert_evaluates_to(spark, expression, cases):
    texts = [None if value is None else str(value) for value in cases]
    assert dict(zip(cases, evaluate(spark, expression, texts))) == cases


def test_quoting_preserves_special_characters(spark):
    text = "it's \\n ${env:HOME} %_ é\n\""
    assert_evaluates_to(spark, f"text = {literals.quoted(text)}", {text: True})


def test_binary_search_matches_bisect(spark):
    for sorted_values in ([], [4], [1, 3, 3, 8], [0, 2, 4, 5, 6, 7, 9]):
        expected = {
            target: bisect_left(sorted_values, target) for target in range(-1, 11)
        }
        assert_evaluates_to(
            spark,
            literals.count_below("bigint(text)", sorted_values, "bigint"),
            expected,
        )


def test_window_start_rounds_down_without_overflow(spark):
    cases = {
        0: 0,
        59_999: 0,
        -1: -60_000,
        -60_000: -60_000,
        -(2**63): -(2**63),
        2**63 - 1: 2**63 - 55_808,
        None: None,
    }
    assert_evaluates_to(spark, clock.floor_to("bigint(text)", 60_000), cases)


def test_event_month_uses_utc_regardless_of_session_time_zone(cramped_spark):
    january_end_ms = clock.to_epoch_millis("2025-02-01") - 1
    cases = {0: "1970-01", january_end_ms: "2025-01", 253_402_300_799_999: "9999-12"}
    assert_evaluates_to(
        cramped_spark,
        clock.event_month("bigint(text)"),
        cases | dict.fromkeys([-1, 2**63 - 1], "invalid"),
    )


def test_iso_timestamps_require_valid_date_and_time_zone(cramped_spark):
    valid = [
        "2024-02-29T23:59:59.123456Z",
        "2025-01-20T10:13:42.3-04:30",
        "2025-01-20T00:00:00+23:59",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-01-20T24:00:00Z",
        "2025-01-20T00:00:60Z",
        "2025-01-20T00:00:00",
    ]
    invalid += [
        "2025-01-20 00:00:00Z",
        "2025-01-20T00:00:00.1234567Z",
        "2025-01-20T00:00:00Z\n",
        "",
    ]
    expected = {
        text: datetime.fromisoformat(text).astimezone(UTC) for text in valid
    } | dict.fromkeys(invalid)
    assert_evaluates_to(cramped_spark, clock.parse_iso_timestamp("text"), expected)


def test_only_canonical_ipv4_addresses_match_cidr_ranges(spark):
    matching = ["172.16.0.0", "172.31.255.255", "10.0.0.1"]
    non_matching = [
        "172.15.255.255",
        "172.32.0.0",
        "10.0.0.01",
        "10.0.0.256",
        "10.0.0",
        " 10.0.0.1",
        "10.0.0.1\n",
        "::1",
    ]
    is_allowed = web.in_networks(
        web.ipv4_to_long("text"), ["10.0.0.0/8", "172.16.0.0/12"]
    )
    assert_evaluates_to(
        spark,
        is_allowed,
        dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False),
    )


def test_parse_duration_sums_components(spark):
    cases = {
        "1m2s": 62_000,
        "812µs": Decimal("0.812"),
        "1.1s": 1100,
        "1h1ms": 3_600_001,
    }
    assert_evaluates_to(
        spark,
        units.parse_duration_ms("text"),
        cases | dict.fromkeys(["5", "-1s", ".5s", "1us", "1S", "1s ", "", None]),
    )


def test_upper_case_maps_characters_one_to_one(spark):
    assert_evaluates_to(
        spark,
        upper_case("text"),
        {" usd": " USD", "zł": "ZŁ", "ßi": "ßI", "𐐨€": "𐐀€", "": ""},
    )
    assert_evaluates_to(
        spark,
        upper_case("text"),
        {"ᾳßé": "ᾼßÉ", "ᾀᾈ": "ᾈᾈ", "ǆǅǄ": "ǄǄǄ", "ŉﬁ": "ŉﬁ", "ა": "Ა"},
    )


def test_key_maps_to_next_virtual_node_on_hash_ring(spark):
    def compute_token(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)

    ring = sorted(
        (compute_token(f"{shard}:{vnode}"), shard)
        for shard in range(3)
        for vnode in range(64)
    )
    tokens = [
        0,
        2**32 - 1,
        *(position + offset for position, _ in ring for offset in (0, 1)),
    ]
    expected = {
        t: next((shard for position, shard in ring if position >= t), ring[0][1])
        for t in tokens
    }
    assert_evaluates_to(spark, hashing.ring_shard("bigint(text)", range(3)), expected)
    assert_evaluates_to(
        spark, hashing.token("text"), {"é": compute_token("é"), "": compute_token("")}
    )
