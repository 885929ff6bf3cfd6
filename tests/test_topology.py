"""Tests for counting topologies, their steps and late event detection."""

import pytest

from eventweir.operators.processors import Processor
from eventweir.operators.windows import as_events, late_events
from eventweir.plans.topology import (
    Step,
    StepRegistry,
    Topology,
    UnknownStepError,
    parse_topologies,
)
from eventweir.sources.daily_table import load_daily
from eventweir.sources.inputs import RECORD_ORDER
from eventweir.streaming.counts import topology_counts
from eventweir.streaming.runner import replay_to_sink
from tests.awkward_tables import generate_edge_case_rows
from tests.support import create_df, record, collect_sorted_rows


def test_event_is_late_once_per_type_watermark_reaches_window_end(spark):
    events = [
        record(n, occurred_at=seconds * 1000)
        for n, seconds in enumerate([0, 59, 61, 30, 119, 60, 125, 61])
    ]
    records_df = create_df(
        spark, "topic_records", [*events, record(8, event_type="other")]
    )
    late_df = late_events(as_events(records_df), RECORD_ORDER)
    assert collect_sorted_rows(late_df, "record_offset", "late_by_ms") == [
        (3, 1000),
        (7, 5000),
    ]


def test_topology_defaults_to_one_minute_windows_by_type_and_warns_on_unknown_field(
    caplog,
):
    assert (Topology("plain").group, Topology("plain").window_ms) == (
        "event_type",
        60_000,
    )
    assert Topology("ids", group_by="eventId").group == "event_id"
    assert Topology("regional", group_by="region").group == "event_type"
    assert "'region'" in caplog.text


def test_unknown_step_fails_fast_with_step_name():
    with pytest.raises(UnknownStepError, match="'enrich'"):
        Topology("broken", [Step("dedup"), Step("enrich")]).count(records=None)
    with pytest.raises(UnknownStepError, match="'enrich'"):
        parse_topologies(
            [{"name": "fine"}, {"name": "broken", "steps": [{"type": "enrich"}]}]
        )


@pytest.mark.parametrize(
    "step",
    [Step("filter_by_type", {"allowedTypes": ["a"]}), Step("dedup", {"hours": 1})],
)
def test_unknown_step_config_key_is_rejected(step):
    with pytest.raises(ValueError, match=f"'{step.type}'.*'{next(iter(step.config))}'"):
        Topology("misspelt", [step]).resolve()


def test_custom_processor_keeps_per_key_state_in_batch_and_streaming(
    cramped_spark, tmp_path
):
    def sample_every(nth):
        return Processor(
            ["event_id"],
            lambda event, count: (
                None if (count or 0) % nth else event,
                (count or 0) + 1,
            ),
        )

    registry = StepRegistry().register_processor("every", sample_every)
    topology = Topology("thinned", [Step("every", {"nth": 4})], group_by="event_id")
    records_df = create_df(
        cramped_spark,
        "topic_records",
        [record(n, event_id="ab"[n % 3 == 0]) for n in range(30)],
    )
    sink_path = replay_to_sink(
        records_df,
        RECORD_ORDER[0],
        tmp_path,
        topology_counts,
        topology=topology,
        steps=registry,
    )
    streamed_df = load_daily(cramped_spark, sink_path).drop("updated_at")
    assert (
        collect_sorted_rows(topology.count(records_df, registry))
        == collect_sorted_rows(streamed_df)
        == [("a", 0, 5), ("b", 0, 3)]
    )


def test_topologies_sharing_a_sink_are_rejected():
    with pytest.raises(ValueError, match="'twin'"):
        parse_topologies([{"name": "twin"}, {"name": "twin", "window_minutes": 5}])


def test_register_step_overrides_previous_registration(spark):
    registry = StepRegistry().register_step(
        "dedup", lambda events_df, keep: events_df.where(keep)
    )
    topology = Topology("own", [Step("dedup", {"keep": "record_offset > 0"})])
    assert collect_sorted_rows(
        topology.count(
            create_df(spark, "topic_records", map(record, range(3))), registry
        )
    ) == [("click", 0, 2)]


def test_topology_counts_match_in_batch_and_streaming(spark, tmp_path):
    steps = [
        {"type": "dedup"},
        {"type": "filter_by_type", "config": {"allowed_types": ["page_view", ""]}},
    ]
    topology = Topology.from_document(
        {"name": "views", "steps": steps, "group_by": "payload", "window_minutes": 4320}
    )
    records_df = create_df(
        spark, "topic_records", generate_edge_case_rows()["topic_records"]
    )
    sink_path = replay_to_sink(
        records_df, RECORD_ORDER[0], tmp_path, topology_counts, topology=topology
    )
    assert collect_sorted_rows(
        load_daily(spark, sink_path).drop("updated_at")
    ) == collect_sorted_rows(topology.count(records_df))
