"""Tests for the command-line interface."""

import json

import pytest

from eventweir.cli import STREAMS, main
from eventweir.jobs import all_jobs
from eventweir.plans.topology import StepRegistry
from eventweir.sources import topics
from eventweir.sources.table import load
from tests.support import create_df, record, collect_sorted_rows


def test_list_prints_every_job_and_stream_with_description(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in [*all_jobs(), *STREAMS])


def test_run_accepts_paths_and_parameters(spark, data_root, tmp_path):
    table_arg = f"topic_records={data_root}/sf0.001/topic_records.parquet"
    main(
        [
            "run",
            "top_users_by_volume",
            "--table",
            table_arg,
            "--set",
            "places=3",
            "--output",
            str(tmp_path),
        ]
    )
    assert collect_sorted_rows(load(spark, tmp_path / "result"), "place") == [
        (1,),
        (2,),
        (3,),
    ]
    with pytest.raises(SystemExit, match="plaices"):
        main(["run", "top_users_by_volume", "--table", table_arg, "--set", "plaices=3"])


def test_stream_accepts_source_sink_and_state(spark, tmp_path):
    create_df(spark, "topic_records", map(record, range(3))).write.parquet(
        f"{tmp_path}/source"
    )
    (tmp_path / "topology").write_text(
        json.dumps({"name": "ids", "group_by": "event_id"})
    )
    path_args = [
        f"--{name}={tmp_path}/{name}"
        for name in ("source", "sink", "state", "topology")
    ]
    main(["stream", "topology_counts", *path_args, "--once"])
    assert collect_sorted_rows(
        load(spark, tmp_path / "sink"), "event_id", "event_count"
    ) == [("e", 3)]


OWN_STEPS = StepRegistry().register_step(
    "without", lambda events, event_id: events.where(events.event_id != event_id)
)


def test_topic_to_topic_runs_custom_steps_from_starting_offsets(spark, tmp_path):
    records_df = create_df(
        spark, "topic_records", [record(n, event_id=f"e{n}") for n in range(6)]
    ).drop("headers")
    # The last message is deliberately corrupted for the test.
    value_expr = "IF(record_offset = 5, X'01', value) AS value"
    metadata_exprs = (
        "int(partition_id) AS partition",
        "record_offset AS offset",
        "appended_at AS timestamp",
    )
    topics.encode(records_df, topics.EVENT_LAYOUT).selectExpr(
        "key", value_expr, *metadata_exprs
    ).write.parquet(f"{tmp_path}/events")
    steps = [{"type": "without", "config": {"event_id": "e2"}}, {"type": "dedup"}]
    topology = {
        "name": "own",
        "steps": steps,
        "source": f"{tmp_path}/events",
        "sink": f"{tmp_path}/counts",
    }
    (tmp_path / "topology").write_text(json.dumps(topology))
    path_args = [f"--{name}={tmp_path}/{name}" for name in ("state", "topology")]
    main(
        [
            "stream",
            "topic_to_topic",
            *path_args,
            f"--steps={__name__}:OWN_STEPS",
            '--start={"0": 1}',
            "--once",
        ]
    )
    main(["compact", f"{tmp_path}/counts"])
    published_df = topics.decode(load(spark, tmp_path / "counts"), topics.COUNT_LAYOUT)
    assert collect_sorted_rows(published_df, "string(key)", "decoded.*") == [
        ("click", "click", 0, 3)
    ]
    assert collect_sorted_rows(
        load(spark, tmp_path / "state/dead_letters"), "value", "reason"
    ) == [(b"\x01", "no frame")]
