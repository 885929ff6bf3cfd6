"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from eventweir.sources.files import Folder

# Small row groups let downstream reads split a file across tasks, regardless of write parallelism.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.row.count.limit": "32768"}
# Half-size row groups, so that a task with two open files buffers no more rows than a task with one.
_HALF_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "16384"}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventweir-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/eventweir/{prefix}-{uuid4().hex}"


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new scratch path."""
    return str(output) if output else new_scratch_path(spark, "output")


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it is computed only once.

    This truncates its lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so later joins broadcast the result only if it is small. `split_by` names a
    boolean column to partition by, so that filters on it benefit from partition pruning.
    """
    scope_path = _scope.get()
    path = (
        f"{scope_path}/{uuid4().hex}"
        if scope_path
        else new_scratch_path(df.sparkSession, "rows")
    )
    if split_by:
        return _materialize_partitioned(df, path, split_by)
    df.write.options(**SPLITTABLE_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _materialize_partitioned(
    df: DataFrame, path: str, partition_column: str
) -> DataFrame:
    spark = df.sparkSession
    previous_max_writers = spark.conf.get(_OPEN_FILES_SETTING)
    # Tasks sort by partition unless the writer limit exceeds the number of partition values: true, false and null.
    spark.conf.set(_OPEN_FILES_SETTING, "4")
    try:
        df.write.options(**_HALF_ROW_GROUP_OPTIONS).partitionBy(
            partition_column
        ).parquet(path)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_max_writers)
    return (
        spark.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in df.columns))
    )


def materialize_and_measure(
    df: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, object]:
    """Materialize `df` and compute `agg_expr` in the same pass. Return the DataFrame and the aggregate value."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"{agg_expr} AS measure"))
    )
    return materialized_df, observation.get["measure"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that streaming jobs don't accumulate scratch files."""
    path = new_scratch_path(spark, "scope")
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        parent, _, name = path.rpartition("/")
        Folder(spark, parent).remove(name)
