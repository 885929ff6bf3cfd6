"""Small input tables that are dense in ties, nulls, boundary values and hot keys.

All data is synthetic, including the IP addresses and the corrupted text.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from eventweir.sources.inputs import SCHEMAS
from tests.support import START, arrow_table, at

DAY = 86_400
START_MS = int(START.timestamp()) * 1000
TYPES = [
    "page_view",
    "page_view",
    "purchase",
    "heartbeat",
    "refund_issued",
    "Page_View",
    "event_x",
    "",
    "t" * 256,
]
TRACE_IDS = [f"{n:032x}" for n in range(6)]
PAYLOADS = [
    '{"url": "/a", "user_id": "whale"}',
    '{"url":null,"user_id":"whale"}',
    '{"url":"ééééé","user_id":7}',
    '{"amount_cents":1,"cart":{"currency":"eur"},"currency" : "usd"}',
    '{"amount_cents":1,"currency":978}',
    '{"currency":"zł","user_id":"whale"}',
    '[{"url":"/a"}]',
    '{"url":"/a"} tail',
    '{"url":',
    "null",
    "",
]


def write_tables(output_dir: Path, rows_per_table: dict[str, list]) -> str:
    """Write all input tables as Parquet, leaving a table empty if no rows are given."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, rows_per_table.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    return {
        "event_types": event_types(),
        "event_owners": [
            (1, "purchase", "v1", "old"),
            (2, "event_x", None, "a"),
            (3, "event_x"),
            (4, None),
            (5, ""),
        ],
        "ingest_requests": _generate_requests(rng),
        "topic_records": _generate_topic_records(rng),
        "raw_events": _generate_stored_events(rng),
        "count_updates": _generate_count_updates(rng),
        "offset_commits": _generate_commits(rng),
        "access_logs": _generate_access_logs(rng),
        "metric_samples": _generate_metric_samples(rng),
        "trace_spans": _spans(rng),
        "load_samples": _generate_load_samples(rng),
        "log_lines": _generate_log_lines(rng),
    }


def event_types() -> list[tuple]:
    def make_rule(field, required=None, max_length=None):
        return {"field": field, "required": required, "max_length": max_length}

    return [
        (1, "page_view", "events.old", [make_rule("gone", True)]),
        (2, "heartbeat", "events.raw", None, "unknownProcessor"),
        (
            3,
            "page_view",
            "events.raw",
            [
                make_rule(None, True),
                make_rule("url", True, 9),
                make_rule("user_id", None, 0),
            ],
        ),
        (
            4,
            "purchase",
            "shop/orders",
            [make_rule("amount_cents", True), make_rule("currency", True, 3)],
            "purchaseEnrichment",
        ),
        (5, "refund_issued", "events.raw", [], "purchaseEnrichment"),
    ]


def _random_event_id(rng: Random) -> str:
    return rng.choice(
        ["stuck", "stuck", "", "i" * 256, *(f"e{rng.randrange(70)}" for _ in range(4))]
    )


def _random_event_time(rng: Random, seconds: int) -> int:
    offset = rng.choice(
        [0, 0, 0, 1, -1, 59_999, 60_000, -60_000, DAY * 1000, -DAY * 1000]
    )
    return (
        rng.choice([-1, -60_000, 0])
        if rng.random() < 0.04
        else START_MS + seconds * 1000 + offset
    )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _generate_requests(rng: Random) -> list[tuple]:
    rows = []
    for request_id in rng.sample(range(1000), 240):
        seconds = rng.randrange(40) * 30
        payload = rng.choice(
            [
                *PAYLOADS,
                {"url": "/b"},
                {"amount_cents": 2, "currency": "gbp"},
                None,
                17,
                [1],
            ]
        )
        envelope = {
            "payload": payload,
            "event_id": rng.choice([_random_event_id(rng)] * 9 + [5]),
            "event_type": rng.choice(TYPES),
            "occurred_at": rng.choice(
                [_random_event_time(rng, seconds)] * 9 + ["7", 1.5, 2**63, None]
            ),
        }
        text = json.dumps(
            {key: value for key, value in envelope.items() if rng.random() < 0.98}
        )
        body = rng.choice([text] * 20 + [None, "", text[:-3], f"[{text}]", f"{text}}}"])
        rows.append(
            (
                request_id,
                at(seconds),
                "10.0.0.1",
                rng.choice(["POST"] * 20 + ["post"]),
                None,
                body,
            )
        )
    return rows


def _generate_topic_records(rng: Random) -> list[tuple]:
    rows = []
    for n in range(400):
        seconds = rng.randrange(40) * DAY // 4 + rng.choice([0, 0, 30, 31, 60])
        traceparent = (
            f"00-{rng.choice(TRACE_IDS)}-{rng.choice('0a') * 16}-0{rng.choice('01bG')}"
        )
        header = {"name": "traceparent", "value": _maybe_null(rng, traceparent)}
        headers = rng.choice(
            [None, [], [header], [{"name": None, "value": traceparent}, header, header]]
        )
        user_payload = json.dumps({"user_id": f"u{rng.randrange(60)}"})
        event = (
            _random_event_id(rng),
            rng.choice(TYPES),
            _random_event_time(rng, seconds),
        )
        nullable_fields = (
            rng.randint(1, 5),
            *event,
            rng.choice([user_payload, rng.choice(PAYLOADS)]),
        )
        regions = [rng.choice([None, "", "east", "East"]) for _ in range(2)]
        rows.append(
            (
                n % 3,
                2**33 + n * 9,
                at(seconds),
                headers,
                *(_maybe_null(rng, v) for v in nullable_fields),
                *regions,
            )
        )
    return rows


def _generate_stored_events(rng: Random) -> list[tuple]:
    timestamps_ms = [
        -1,
        0,
        1_733_011_199_999,
        1_733_011_200_000,
        1_738_364_400_000,
        1_738_371_600_000,
        253_402_300_800_000,
    ]
    payloads = [
        *PAYLOADS,
        "x" * 102_399,
        json.dumps({"url": "é" * 51_200}, ensure_ascii=False),
    ]
    return [
        (
            f"e{n}",
            rng.choice(TYPES),
            rng.choice([*timestamps_ms, START_MS + 5 * DAY * 1000]),
            rng.choice(payloads),
        )
        + (_maybe_null(rng, at(rng.choice([0, 6 * DAY, 6 * DAY + 0.001]))),)
        for n in range(0, 160, 2)
    ]


def _generate_count_updates(rng: Random) -> list[tuple]:
    rows = [
        (n, at(rng.randrange(9)), rng.choice(["east", "west"]))
        + tuple(
            _maybe_null(rng, v)
            for v in (rng.choice("ab"), rng.randrange(4) * 60_000, rng.randrange(9))
        )
        for n in range(90)
    ]
    return rows + rows[::7]


def _generate_commits(rng: Random) -> list[tuple]:
    group_partitions = [
        ("raw-sink", 0),
        ("raw-sink", 1),
        ("audit", 0),
        ("audit", 2),
        ("audit", 9),
        ("elsewhere", 9),
    ]
    return [
        (
            n,
            at(rng.randrange(-1, 40) * DAY // 4),
            *rng.choice(group_partitions),
            2**33 + rng.randrange(420) * 9,
        )
        for n in range(90)
    ]


def _generate_access_logs(rng: Random) -> list[dict]:
    services = ["api"] * 3 + [
        "api-shadow",
        "api-canary",
        "api-canary",
        "new-shadow",
        "new-canary",
        None,
    ]
    client_ips = ["10.0.0.1"] * 5 + [
        "172.31.255.255",
        "172.32.0.0",
        "192.168.01.1",
        " 10.0.0.1",
        "::1",
        "10.0.0.256",
    ]
    return [
        {
            "log_id": log_id,
            "started_at": at(
                rng.choice([0, 0, rng.randrange(14)]) * DAY + rng.randrange(9) * 30
            ),
            "entrypoint": "web",
            "service": rng.choice(services),
            "client_ip": rng.choice(client_ips),
            "request_path": rng.choice(
                ["/v1/events", "/v1/events", "/v1/events?a?b", "/v1/events/", "?"]
            ),
            "status_code": rng.choice(
                [202] * 30 + [200, 301, 400, 401, 403, 413, 422, 429, 500, 503, 600]
            ),
            "duration_us": _maybe_null(
                rng,
                rng.choice([199_999, 200_000, 300_000, 800_000, 800_001] * 9 + [-5]),
            ),
            "bytes_in": rng.choice([None, 1, 10_485_760, 10_485_761]),
            "auth_ok": rng.choice([None, True, False]),
            "network_error": rng.choice([None] * 60 + ["refused", "tls", "reset"]),
            "trace_id": rng.choice([None, "unknown", *TRACE_IDS]),
        }
        for log_id in rng.sample(range(-500, 500), 420)
    ]


def _generate_metric_samples(rng: Random) -> list[tuple]:
    series = [
        *(
            ("entrypoint_requests_total", {"code": code, "entrypoint": "web"})
            for code in ("200", "2000", "503", None)
        ),
        *(
            ("request_duration_seconds_bucket", {"le": bound})
            for bound in ("0.1", "0.10", "5", "+Inf", "0", "x")
        ),
        *(
            (metric, {"service": name})
            for metric in ("server_up", "alert_firing")
            for name in ("api", None)
        ),
        *(
            (metric, {})
            for metric in (
                "service_requests_total",
                "http_requests_total",
                "open_connections",
            )
        ),
        *(
            (metric, {"entrypoint": "web"})
            for metric in ("request_bytes_total", "response_bytes_total")
        ),
    ]
    rows = []
    for metric, labels in series:
        label_entries = [
            {"name": name, "value": value}
            for name, value in sorted({"instance": "a", **labels}.items())
        ]
        values = (
            [0.0, 1.0]
            if metric in ("server_up", "alert_firing")
            else [float(n) for n in range(0, 40, 4)]
        )
        for _ in range(30):
            seconds = DAY - 150 + rng.choice([0, 0, 900]) + rng.randrange(40) * 7.5
            rows.append(
                (
                    metric,
                    label_entries,
                    at(seconds),
                    rng.choice(values * 4 + [float("nan"), float("inf")]),
                )
            )
    return rows + rows[::9]


def _spans(rng: Random) -> list[tuple]:
    span_names = [
        "ingest",
        "parse",
        "lookup",
        "validate",
        "enrich",
        "dedup",
        "produce",
        "store",
        "aggregate",
    ]
    rows = []
    for trace_index, span_count in enumerate(
        [90, *(rng.randint(1, 11) for _ in range(24))]
    ):
        for n in range(span_count):
            parent = (
                rng.choice([n - 1] * 14 + [0, 0, rng.randrange(span_count), 999, None])
                if n
                else None
            )
            timing = (
                START_MS * 1000
                + trace_index % 2 * DAY * 10**6
                + rng.randrange(-2, 6) * 125_000,
            )
            timing += (rng.choice([-10, 0, 125_000, 250_000, 875_000]),)
            service = _maybe_null(
                rng, f"s{n % 3}" if trace_index == 0 else f"t{n + rng.randrange(2)}"
            )
            ids = (
                f"trace{trace_index}",
                f"span{n}",
                None if parent is None else f"span{parent}",
            )
            rows.append(
                (
                    *ids,
                    service,
                    span_names[n % 9],
                    *timing,
                    rng.choice([None] + [False] * 30 + [True]),
                )
            )
    cyclic_spans = [
        ("loop", span, parent, "s0", "call", 0, 1)
        for span, parent in ["ab", "ba", "ca", "dd"]
    ]
    return rows + rows[::11] + cyclic_spans


def _generate_load_samples(rng: Random) -> list[tuple]:
    rows = [
        (n, n % 5, rng.choice(["sustained", "burst", "Burst"]), at(rng.randrange(30)))
        + (
            _maybe_null(rng, rng.randrange(50)),
            rng.randrange(9000),
            rng.choice([0, 200, 202, 399, 429, 503]),
        )
        + (_maybe_null(rng, rng.randrange(2_000_000)),)
        for n in range(240)
    ]
    return [*rows, (999, 9, "burst", at(-1), 1, 1, 0, None)]


def _generate_log_lines(rng: Random) -> list[tuple]:
    lines_by_kind = {
        "summary": [
            "  http_req_duration...: max=1m2.5s  med=1.1s p(95)=1100ms p(99)=1h avg=812µs avg=1s min=1",
            "http_req_duration.: med=5ms p(95)=4ms p(99)=9ms p(90)=.5s",
            "http_req_duration..: med=5ms p(95)=4ms",
            "    http_reqs.....: 17  3.5/s",
            "http_reqs.: 1.5 x/s",
            "http_req_failed..: 2% 1 out of 50",
            "http_reqs_total..: 9 9/s",
            "",
        ],
        "resources": [
            *["a 1.5% 2GiB / 9GiB", "b 1.5% 512B / x", "b 0% 1.5KiB / x"],
            *["a  9% 1B / x", "c 1% 1MB / x", "---"],
        ],
        "access": [
            '{"timestamp":"2025-01-20T10:13:42.365-04:00","trace_id":"t","status_code":200,"user_id":7}',
            '{"timestamp":"2025-02-30T00:00:00Z","status_code":"200","endpoint":" /a\\u00e9"}',
            '{"timestamp":"2025-01-20 00:00:00Z","status_code":2147483648,"nested":{"span_id":"s"}}',
            '{"timestamp":"2025-01-20T00:00:00Z","status_code":200.0',
            "plain text",
            "[]",
        ],
    }
    kinds = list(lines_by_kind)
    return [
        (
            file_id,
            line_no,
            kinds[file_id % 3],
            rng.choice(lines_by_kind[kinds[file_id % 3]]),
        )
        for file_id in range(36)
        for line_no in range(rng.randint(1, 6))
    ]
