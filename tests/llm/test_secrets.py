"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from eventweir.llm.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.llm.corpus import create_df, collect_sorted_rows, sample

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_KEY = "q7Zp2Xv9Lk4Rw8Nt3Bm6Hs1Jd5Gy"


def compute_expected_max_entropy(text, window):
    window_counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in char_counts)
        for char_counts in window_counts
    )


def compute_expected_findings(doc_id, text):
    def format_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )

    pattern_findings = [
        (kind, *match.span())
        for kind, regex, group, min_length in SECRET_PATTERNS
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    entropy_findings = [
        (kind, *match.span())
        for kind, alphabet, window, min_entropy in CHARACTER_CLASSES
        for match in re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text or "")
        if compute_expected_max_entropy(match[0], window) >= min_entropy
        and not any(re.search(pattern, match[0]) for pattern in ALLOW_LIST)
    ]
    counts = (
        sum(span[0] == kind for span in pattern_findings)
        for kind, *_ in SECRET_PATTERNS
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(format_spans(pattern_findings).encode()).hexdigest(),
        format_spans(pattern_findings + entropy_findings),
    )


@pytest.mark.parametrize(
    "each", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, each):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(each.alphabet[: n + 1], k=each.window + n % 5 * 40))
        for n in range(70)
    ]
    entropy_df = create_df(spark, enumerate(texts)).selectExpr(
        "doc_id", peak_entropy("text", each)
    )
    expected = {
        n: compute_expected_max_entropy(text, each.window)
        for n, text in enumerate(texts)
    }
    assert dict(collect_sorted_rows(entropy_df)) == pytest.approx(expected, abs=1e-5)


def test_detects_padded_keys_and_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "7c9e6679-7425-40de-944b-e07fc1f90ae8",
        "QuickBrownFoxJumpsOverLazyDog",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    docs_df = create_df(
        spark,
        enumerate(
            [
                "z" * 900 + RANDOM_KEY + "z" * 900,
                "secret: example-value",
                *non_secrets[1:],
            ]
        ),
    )
    kinds = [
        kinds
        for _, kinds in collect_sorted_rows(
            find_secrets(docs_df), "doc_id", "secrets.kind"
        )
    ]
    assert kinds == [["entropy_base64"], ["assign"], [], []]
    assert find_secrets(docs_df, allow_list=()).where("size(secrets) > 0").count() == 4
    assert find_secrets(create_df(spark, [(0, non_secrets[0])])).first().secrets == []


def test_redacts_overlapping_findings_once_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{"9d3b7a54c0ffee12" * 2}.x" and {RANDOM_KEY}': '😀 token = "[REDACTED]" and [REDACTED]',
        f"{RANDOM_KEY} é\n": "[REDACTED] é\n",
        "passwd=hunter22 " * 20_000: "passwd=[REDACTED] " * 20_000,
        "token: short": "token: short",
        "": "",
        None: None,
    }
    docs_df = create_df(spark, enumerate(cases)).selectExpr(
        "*", "1 AS secrets", "2 AS _text", "3 AS _spans"
    )
    redacted_df = redact_secrets(find_secrets(docs_df))
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "_text") == [
        (n, text, 2) for n, text in enumerate(cases.values())
    ]
