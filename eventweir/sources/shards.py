"""Sharded event storage and scatter-gather queries that tolerate shard failures."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from eventweir.functions.hashing import token
from eventweir.operators.relational import union_by_name, summarize
from eventweir.session import run_concurrently
from eventweir.sources.files import Folder
from eventweir.sources.inputs import SCHEMAS, read_rows
from eventweir.sources.scratch import materialize
from eventweir.sources.table import save

logger = logging.getLogger(__name__)


def write_shards(events_df: DataFrame, path: str, shards: int = 8) -> dict[int, str]:
    """Shard events by the hash of `event_id` under the new directory `path`. Return the path of each shard."""
    events_df.selectExpr(
        "*", f"{token('event_id')} % {shards} AS shard"
    ).write.partitionBy("shard").parquet(path)
    root = Folder(events_df.sparkSession, path)
    for shard in range(shards):
        root.make(f"shard={shard}")
    return {shard: f"{root.path}/shard={shard}" for shard in range(shards)}


def query_shards(
    spark: SparkSession,
    shard_paths: Mapping[int, str],
    query: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, dict[int, str]]:
    """Run `query` on all shards concurrently. Return the results with a `shard` column, and the errors by shard.

    Each result is materialized before the union, so a shard that fails midway contributes no partial rows.
    """
    failures: dict[int, str] = {}

    def query_shard(shard: int) -> DataFrame | None:
        try:
            events_df = read_rows(spark, shard_paths[shard], SCHEMAS["raw_events"])
            return materialize(query(events_df).selectExpr("*", f"{shard} AS shard"))
        except (PySparkException, Py4JJavaError) as error:
            failures[shard] = str(getattr(error, "java_exception", error)).partition(
                "\n"
            )[0]
            logger.warning("shard %d did not answer: %s", shard, failures[shard])
            return None

    results = run_concurrently(
        spark, *(partial(query_shard, shard) for shard in shard_paths)
    )
    if len(failures) == len(shard_paths):
        raise ConnectionError(f"no shard answered: {failures}")
    return union_by_name(results), failures


def gather_type_counts(
    spark: SparkSession, shard_paths: Mapping[int, str], failure_log_path: str
) -> DataFrame:
    """Count events by type across available shards. List failed shards in the result and log their errors."""
    agg_exprs = ("count(*) AS held", "max(occurred_at) AS latest")
    counts_df, failures = query_shards(
        spark, shard_paths, lambda df: summarize(df, ["event_type"], *agg_exprs)
    )
    errors = pa.table({"shard": list(failures), "error": list(failures.values())})
    save(spark.createDataFrame(errors, "shard INT, error STRING"), failure_log_path)
    return summarize(
        counts_df,
        ["event_type"],
        "sum(held) AS events",
        "max(latest) AS latest_occurred_at",
        "count(*) AS shards_with_rows",
        f"'{','.join(map(str, sorted(failures)))}' AS failed_shards",
    )
