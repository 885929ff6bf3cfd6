"""Command-line interface for listing and running batch and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
import signal
from collections.abc import Callable, Sequence
from threading import Event
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventweir.jobs import all_jobs
from eventweir.operators.ingest import parse_custom_checks
from eventweir.plans.registry import Registry
from eventweir.plans.topology import Topology
from eventweir.session import build_session
from eventweir.sources.files import read_document
from eventweir.sources.inputs import SCHEMAS, resolve_input_path
from eventweir.sources.scratch import scratch_scope
from eventweir.sources.table import Table, save
from eventweir.sources.topics import parse_broker_location
from eventweir.streaming import counts, ingestion, monitors, sinks
from eventweir.streaming.runner import (
    run_available_now,
    read_parquet_stream,
    run_until_stopped,
)
from eventweir.streaming.subscriptions import read_messages, read_records

_MESSAGES = "messages"
# Maps each streaming job to the input table that defines its source schema.
_STREAM_INPUTS = {
    ingestion.ingest_requests: "ingest_requests",
    ingestion.requests_to_tables: "ingest_requests",
    counts.topology_counts: "topic_records",
    counts.topic_to_topic: _MESSAGES,
    counts.deduplicated_log: "topic_records",
    counts.closed_window_counts: "topic_records",
    counts.watermarked_counts: "topic_records",
    sinks.event_sink: "topic_records",
    sinks.count_sink: "count_updates",
    sinks.database_event_sink: "topic_records",
    sinks.database_count_sink: "count_updates",
    sinks.redeliver: "topic_records",
    monitors.quota_usage: "access_logs",
    monitors.breaker_watch: "access_logs",
    monitors.live_request_rates: "metric_samples",
    monitors.hot_user_watch: "topic_records",
    monitors.trace_collector: "trace_spans",
}
STREAMS = {stream.__name__: stream for stream in _STREAM_INPUTS}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventweir", description="Event pipelines and their monitoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all jobs and streams").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser("run", help="run a job over tables")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", help="folder that holds NAME.parquet for each input table"
    )
    run_parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="location of one input table",
    )
    run_parser.add_argument(
        "--output",
        help="folder for the job's tables and its result; without it, a few rows are shown",
    )

    stream_parser = subparsers.add_parser(
        "stream", help="run a stream until it is interrupted"
    )
    stream_parser.set_defaults(command=_stream)
    stream_parser.add_argument("job", choices=STREAMS, metavar="STREAM")
    stream_parser.add_argument(
        "--source", help="folder of Parquet files, or kafka://SERVERS/TOPIC"
    )
    stream_parser.add_argument(
        "--sink",
        help="where the results go: a folder, or the topic or database of the stream",
    )
    stream_parser.add_argument(
        "--state", required=True, help="where the stream keeps what it needs to resume"
    )
    stream_parser.add_argument(
        "--registry",
        help="event types as a table, YAML or JSON, for the ingestion streams",
    )
    stream_parser.add_argument(
        "--topology",
        help="file with one topology definition, which may name source and sink",
    )
    stream_parser.add_argument(
        "--rules",
        help="file with your own rules and payload processors, for the ingestion streams",
    )
    stream_parser.add_argument(
        "--start",
        default="earliest",
        help='earliest, latest or first offsets such as {"0": 17}',
    )
    stream_parser.add_argument(
        "--value-format",
        choices=["avro", "json"],
        default="avro",
        help="of a topic's messages",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files to take into one micro-batch"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when the present input is processed"
    )

    compact_parser = subparsers.add_parser(
        "compact",
        help="rewrite a table in few files and list the folders that this frees",
    )
    compact_parser.set_defaults(command=_compact)
    compact_parser.add_argument(
        "table", help="location of a table that no stream is writing to"
    )

    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--steps",
            metavar="MODULE:NAME",
            help="a StepRegistry with your own topology steps",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter of the job",
        )
    return parser


def _list(options: argparse.Namespace) -> None:
    for title, functions in [("Jobs", all_jobs()), ("Streams", STREAMS)]:
        print(f"{title}:")
        for name, function in sorted(functions.items()):
            print(f"  {name}: {inspect.getdoc(function).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    parameters = _parse_parameters(options.set)
    inputs = {
        table: resolve_input_path(options.data, table)
        for table in SCHEMAS
        if options.data
    } | _parse_assignments(options.table)
    if "output" in inspect.signature(job).parameters:
        parameters["output"] = options.output
    spark = build_session()
    with scratch_scope(spark):
        result = _call_job(
            job, spark, inputs, **parameters, **_resolve_custom_steps(options)
        )
        if options.output:
            save(result, f"{options.output}/result")
        else:
            result.show()


def _stream(options: argparse.Namespace) -> None:
    spark = build_session()
    job = STREAMS[options.job]
    parameters = _parse_parameters(options.set)
    if options.registry:
        parameters["registry"] = Registry.load(spark, {"event_types": options.registry})
    if options.rules:
        parameters |= parse_custom_checks(read_document(spark, options.rules))
    if options.topology:
        topology = parameters["topology"] = Topology.from_document(
            read_document(spark, options.topology)
        )
        options.source, options.sink = (
            options.source or topology.source,
            options.sink or topology.sink,
        )
    if "value_format" in inspect.signature(job).parameters:
        parameters["value_format"] = options.value_format
    if not (options.source and options.sink):
        raise SystemExit("give --source and --sink, or a --topology that names them")
    source = _read_source(spark, options, _STREAM_INPUTS[job])
    writer = _call_job(
        job,
        source,
        options.sink,
        options.state,
        **parameters,
        **_resolve_custom_steps(options),
    )
    if options.once:
        run_available_now(writer)
        return
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    run_until_stopped(writer, stop_event)


def _read_source(
    spark: SparkSession, options: argparse.Namespace, table: str
) -> DataFrame:
    reader_args = (
        spark,
        options.source,
        options.state,
        _decoded(options.start),
        options.files_per_batch,
    )
    if table == _MESSAGES:
        return read_messages(*reader_args)
    if table == "topic_records":
        return read_records(*reader_args, options.value_format)
    if parse_broker_location(options.source) or options.start != "earliest":
        raise SystemExit(
            f"{options.job} reads {table}, which can only come from files and has no offsets"
        )
    return read_parquet_stream(
        spark, options.source, SCHEMAS[table], options.files_per_batch
    )


def _resolve_custom_steps(options: argparse.Namespace) -> dict[str, Any]:
    return {"steps": pkgutil.resolve_name(options.steps)} if options.steps else {}


def _compact(options: argparse.Namespace) -> None:
    table = Table(build_session(), options.table)
    table.replace(table.read())
    print("\n".join(table.unused_folders()))


def _call_job(job: Callable, *args: Any, **kwargs: Any) -> Any:
    try:
        inspect.signature(job).bind(*args, **kwargs)
    except TypeError as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    return job(*args, **kwargs)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }


def _parse_parameters(assignments: Sequence[str]) -> dict[str, Any]:
    return {
        name: _decoded(text) for name, text in _parse_assignments(assignments).items()
    }


def _decoded(text: str) -> Any:
    """Parse `text` as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text
