"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from typing import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit
from pyspark.sql.types import StructType

from eventweir.llm.arrays import iter_slices
from eventweir.sources.scratch import materialize_and_measure

_MIN_BYTES_PER_TASK = 512 * 1024
_MAX_BROADCAST_IDS = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Kernel = Callable[[pa.Array], Sequence]


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return col(quote_identifier(name))


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once. Existing columns with the same names are replaced."""
    temp_col = f"_{uuid4().hex}"
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def apply_arrow_kernel(
    values: Column, make_kernel: Callable[[], Kernel], schema: StructType
) -> Column:
    """Apply a kernel to `values` in an Arrow UDF, a few megabytes at a time, returning a struct of type `schema`.

    `make_kernel` runs once per task. Only `values` is sent to Python; all other columns stay in the JVM.
    """
    names = schema.names

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for chunk in iter_slices(batch):
                yield pa.StructArray.from_arrays(kernel(chunk), names)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return arrow_udf(run_kernel, schema).asNondeterministic()(values)


def with_kernel_columns(
    df: DataFrame, values: Column, make_kernel: Callable[[], Kernel], schema_ddl: str
) -> DataFrame:
    """Add the kernel's output columns, as declared in `schema_ddl`; see `apply_arrow_kernel`."""
    schema = StructType.fromDDL(schema_ddl)
    return with_struct_fields(
        df, apply_arrow_kernel(values, make_kernel, schema), schema.names
    )


class KeySet:
    """Materialized integer keys for semi and anti joins. Broadcast when small enough, to avoid shuffling text."""

    def __init__(self, keys: DataFrame):
        self._name = f"_{uuid4().hex}"
        materialized, self.size = materialize_and_measure(keys.toDF(self._name))
        self._keys = (
            broadcast(materialized) if self.size <= _MAX_BROADCAST_IDS else materialized
        )

    def keep(self, df: DataFrame, key: Column) -> DataFrame:
        return df.join(self._keys, key == col(self._name), "semi")

    def drop(self, df: DataFrame, key: Column) -> DataFrame:
        return df.join(self._keys, key == col(self._name), "anti") if self.size else df


def filter_by_ids(df: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return the rows whose integer id is in `ids`."""
    return KeySet(ids.select(column(id_col))).keep(df, column(id_col))


def estimate_num_partitions(
    df: DataFrame, row_bytes: Column, partition_bytes: int
) -> int:
    """Estimate the partition count for a target size of `partition_bytes`, raising it if cores would be idle."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        -(-total_bytes // partition_bytes),
        min(cores, total_bytes // _MIN_BYTES_PER_TASK),
        1,
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for steps that write results to shared storage."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
