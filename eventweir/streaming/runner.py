"""Helpers for running streaming queries: micro-batch handlers, triggers, graceful shutdown and table replay."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import partial
from threading import Event
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from eventweir.functions.literals import count_below
from eventweir.operators.relational import summarize
from eventweir.operators.skew import rows_per_task
from eventweir.sources.files import Folder
from eventweir.sources.scratch import (
    SPLITTABLE_WRITE_OPTIONS,
    resolve_output_path,
    scratch_scope,
)
from eventweir.sources.table import BatchId

REPLAY_BATCHES_SETTING = "spark.eventweir.replayBatches"
_MIN_SEGMENTS = 3
_SAMPLES_PER_SEGMENT = 100
_MAX_SAMPLES = 100_000
_STREAM_ID = "stream-id"
_POLL_INTERVAL_SECONDS = 0.2
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def foreach_batch(
    df: DataFrame, state: str, handler: Callable[[DataFrame, BatchId], object]
) -> DataStreamWriter:
    """Call `handler` on every micro-batch, with a batch id that tables use for idempotent writes.

    The id is scoped to the `state` directory, so batches of a stream restarted in a new directory
    aren't mistaken for replays.
    """
    state_dir = Folder(df.sparkSession, state)
    stream_id = state_dir.settled(_STREAM_ID, lambda: uuid4().hex)

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, BatchId(stream_id, batch_number))

    return df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{state_dir.path}/checkpoint"
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under `path` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def run_available_now(job: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    query = job.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_until_stopped(
    job: DataStreamWriter,
    stop_event: Event,
    interval_seconds: float = 10,
    grace_seconds: float = 30,
) -> None:
    """Run until `stop_event` is set. A batch that doesn't finish within the grace period is retried on restart."""
    query = job.trigger(processingTime=f"{interval_seconds} seconds").start()
    try:
        while not stop_event.is_set() and not query.awaitTermination(
            _POLL_INTERVAL_SECONDS
        ):
            pass
        deadline = time.monotonic() + grace_seconds
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            query.awaitTermination(_POLL_INTERVAL_SECONDS)
    finally:
        query.stop()


def replay(
    df: DataFrame,
    arrival: str,
    path: str,
    *jobs: Callable[[DataFrame], DataStreamWriter],
    keys: Sequence[str] = (),
) -> None:
    """Replay a table through streaming jobs, e.g. for a backfill, ordered by the integer expression `arrival`.

    Rows are range-partitioned into segments of bounded size. Segments are published one at a time,
    and every job finishes each before the next, so ordering doesn't depend on file timestamps. An
    interrupted replay resumes when called with the same `path`. If a job processes each key in a
    single task, pass the key columns as `keys` to size the segments for the most frequent key.
    """
    spark = df.sparkSession
    replay_dir = Folder(spark, path)
    is_first_run = not replay_dir.has("waiting")
    if is_first_run:
        staging_dir = f"draft-{uuid4().hex}"
        _write_segments(df, arrival, f"{replay_dir.path}/{staging_dir}", keys)
        replay_dir.make("released")
        replay_dir.move(staging_dir, "waiting")
    segments = [
        name.removeprefix("waiting/") for name in replay_dir.find("waiting/segment=*")
    ]
    writers = [
        job(read_parquet_stream(spark, f"{replay_dir.path}/released", df.schema))
        for job in jobs
    ]
    _publish_segments(replay_dir, segments, writers)
    if is_first_run:
        for segment in segments:
            replay_dir.remove(f"released/{segment}")


def _publish_segments(
    replay_dir: Folder, segments: list[str], writers: list[DataStreamWriter]
) -> None:
    """Publish and process segments one at a time. Queries are stopped during non-atomic directory moves."""
    queries: list[StreamingQuery] = []
    try:
        for segment in segments or [None]:
            if segment:
                replay_dir.move(f"waiting/{segment}", f"released/{segment}")
            if not queries:
                queries.extend(writer.start() for writer in writers)
            for query in queries:
                query.processAllAvailable()
                if not query.isActive:
                    raise InterruptedError(
                        f"the replay in {replay_dir.path} was stopped before its end"
                    )
            if not replay_dir.moves_atomically:
                _stop_all(queries)
    finally:
        _stop_all(queries)


def _stop_all(queries: list[StreamingQuery]) -> None:
    while queries:
        queries.pop().stop()


def replay_to_sink(
    df: DataFrame,
    arrival: str,
    output: str | None,
    job: Callable[..., DataStreamWriter],
    keys: Sequence[str] = (),
    **options,
) -> str:
    """Run `replay` for one job, with its `sink` and `state` under `output`, and return the sink path.

    If `keys` is given, the job's `expected_keys` defaults to the row count, an upper bound on key cardinality.
    """
    output_path = resolve_output_path(df.sparkSession, output)
    job_options = {"expected_keys": df.count(), **options} if keys else options
    configured_job = partial(
        job, sink=f"{output_path}/sink", state=f"{output_path}/state", **job_options
    )
    replay(df, arrival, f"{output_path}/feed", configured_job, keys=keys)
    return f"{output_path}/sink"


def _write_segments(
    df: DataFrame, arrival: str, path: str, keys: Sequence[str]
) -> None:
    """Write `df` to `path`, range-partitioned into segments by `arrival`.

    Boundaries are sampled from the rows with the lowest hashes, so they are deterministic across machines.
    """
    num_segments = _estimate_segment_count(df, keys)
    hash_columns = (
        col(name)
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "double", "timestamp")
    )
    hashed = df.select(
        xxhash64(expr(arrival), *hash_columns).alias("draw"),
        expr(arrival).alias("time"),
    )
    sample = hashed.orderBy("draw", "time").take(
        min(num_segments * _SAMPLES_PER_SEGMENT, _MAX_SAMPLES)
    )
    if not sample:
        df.write.parquet(f"{path}/segment=empty")
        return
    arrival_times = sorted(row.time for row in sample)
    boundaries = [
        arrival_times[(n * len(arrival_times) - 1) // num_segments]
        for n in range(1, num_segments)
    ]
    segment_expr = (
        f"lpad({count_below(arrival, boundaries, 'bigint')}, 9, '0') AS segment"
    )
    df.selectExpr("*", segment_expr).write.options(
        **SPLITTABLE_WRITE_OPTIONS
    ).partitionBy("segment").parquet(path)


def _estimate_segment_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Choose a segment count that limits each shuffle partition and key to about `rows_per_task` rows per segment."""
    conf = df.sparkSession.conf
    target_rows = rows_per_task(df)
    if configured := conf.get(REPLAY_BATCHES_SETTING, None):
        return int(configured)
    row_count = df.count()
    max_task_rows = row_count // int(conf.get(_SHUFFLE_PARTITIONS))
    if keys and row_count > _MIN_SEGMENTS * target_rows:
        max_task_rows = max(
            max_task_rows,
            summarize(df, keys, "count(*) AS size").selectExpr("max(size)").first()[0],
        )
    return max(_MIN_SEGMENTS, max_task_rows // target_rows)
