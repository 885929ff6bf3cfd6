"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventweir.llm.chat import conversation_digests, format_conversations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    sample,
    generate_random_strings,
)

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def make_edge_case_turns():
    rng = random.Random(3)
    markup_fragments = [
        "<turn ",
        "user",
        ">",
        "<also/>",
        "</turn>\n",
        "&",
        "&lt;",
        "&amp;",
        "\\",
        "\n",
        "😀",
    ]
    texts = [*EDGE_CASE_TEXTS, *generate_random_strings(markup_fragments, 60, 6)]
    roles = ["user", "assistant", "assistant", None, "a>\n<b&"]
    conv_ids = [None, *range(12)]
    turn_numbers = [None, *range(-3, 12)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(200)
    ]
    return [*rows, *rows[:10], (99, 0, "assistant", generate_prose(0, 200_000))]


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "é <b>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "there"),
        (1, 3, "assistant", None),
    ]
    [row] = format_conversations(create_df(spark, rows, "conversations")).collect()
    assert (
        row.formatted
        == "<turn user>Hi<also/>there</turn>\n<turn assistant>é &lt;b&gt;<also/></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "é &lt;b&gt;",
        "",
    ]


@pytest.mark.parametrize("segment_turns", [1, 4, 256])
def test_edge_case_turns_round_trip_for_any_segment_size(spark, segment_turns):
    turns_df = create_df(spark, make_edge_case_turns(), "conversations").selectExpr(
        "*", "1 AS key", "2 AS turns", "3 AS segment"
    )
    digests_df = conversation_digests(
        format_conversations(turns_df, segment_turns=segment_turns)
    )
    assert collect_sorted_rows(digests_df, *DIGEST_COLUMNS) == sort_rows(
        compute_expected_digests(make_edge_case_turns())
    )


def test_long_conversation_is_split_into_segments_losslessly(spark):
    rows = [
        (1, turn, "user" if turn % 7 < 3 else "assistant", f"turn {turn}")
        for turn in range(1_000)
    ]
    turns_df = create_df(spark, rows, "conversations")
    segments = format_conversations(turns_df).orderBy("segment").collect()
    [unsegmented] = format_conversations(turns_df, segment_turns=1_000).collect()
    assert [row.is_whole for row in (*segments, unsegmented)] == [False] * 4 + [True]
    assert "".join(row.formatted for row in segments) == unsegmented.formatted
