"""Primary-key tables in an SQLite file, which any process with file access can use without a server.

Spark has no built-in JDBC support for SQLite, so each task connects through Python. Reads are
concurrent and writes are serialized, so the file must be on a shared mount with working file locks.

Writes commit batch by batch: a failure leaves a partial write, which a retry with 'ignore' or
'update' completes. Timestamps are stored as epoch microseconds, and NaN as null.
"""

from __future__ import annotations

import math
import sqlite3
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from eventweir.sources.table import IntegrityError

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEME = "sqlite:"

_LOCK_WAIT_SECONDS = 3600
_CACHE_KIB = 32 * 1024
_FETCH_ROWS = 512


class _TypeMapping(NamedTuple):
    """The SQLite column type, Arrow type and read/write SQL conversion templates for a Spark type."""

    declared: str
    carrier: pa.DataType
    sent: str = "{}"
    bound: str = "?"
    selected: str = "{}"
    received: str = "{}"


_TYPES = {
    "int": _TypeMapping("INT", pa.int32()),
    "bigint": _TypeMapping("BIGINT", pa.int64()),
    "double": _TypeMapping("DOUBLE", pa.float64()),
    "boolean": _TypeMapping("BOOLEAN", pa.int64(), received="boolean({})"),
    "timestamp": _TypeMapping(
        "TIMESTAMP_MICROS",
        pa.int64(),
        sent="unix_micros({})",
        received="timestamp_micros({})",
    ),
    "string": _TypeMapping(
        "TEXT",
        pa.binary(),
        "binary({})",
        "CAST(? AS TEXT)",
        "CAST({} AS BLOB)",
        "string({})",
    ),
}
_TYPES_BY_DECLARATION = {mapping.declared: mapping for mapping in _TYPES.values()} | {
    "INTEGER": _TYPES["bigint"],
    "REAL": _TYPES["double"],
}


class SqliteTable:
    """The `DatabaseTable` backend for `sqlite:PATH` URLs."""

    def __init__(self, spark: SparkSession, url: str, name: str, key: Sequence[str]):
        self._spark = spark
        self._name = _quote_identifier(name)
        self._key = list(map(_quote_identifier, key))
        self._uri = Path(url.removeprefix(SCHEME)).absolute().as_uri()
        self._null_index = _quote_identifier(f"{name}_null_keys")

    def write(self, df: DataFrame, on_conflict: str) -> None:
        types = {_quote_identifier(name): _TYPES[dtype] for name, dtype in df.dtypes}
        with _connection(self._uri, "rwc") as connection, connection:
            connection.execute("BEGIN IMMEDIATE")
            for statement in self._schema_changes(
                types, self._stored_types(connection)
            ):
                connection.execute(statement)
        if on_conflict == "error" and (
            duplicate_key := df.select(self._key)
            .intersect(self.read().select(self._key))
            .first()
        ):
            raise IntegrityError(
                f"the table {self._name} already holds the key {duplicate_key.asDict()}"
            )
        # Sort by key, or each transaction would rewrite pages throughout the primary key index.
        sorted_df = df.repartitionByRange(*self._key).sortWithinPartitions(*self._key)
        encoded_df = sorted_df.selectExpr(
            *(
                f"{mapping.sent.format(name)} AS {name}"
                for name, mapping in types.items()
            )
        )
        write_partition = partial(
            _write_batches, uri=self._uri, statement=self._insert(types, on_conflict)
        )
        encoded_df.mapInArrow(write_partition, encoded_df.schema).write.format(
            "noop"
        ).mode("append").save()

    def read(self) -> DataFrame:
        """Read the whole table in parallel, with one rowid range per core."""
        with _connection(self._uri) as connection:
            types = self._stored_types(connection)
            bound_queries = (
                f"(SELECT coalesce({agg}(rowid), 0) FROM {self._name})"
                for agg in ("min", "max")
            )
            min_id, max_id = connection.execute(
                f"SELECT {', '.join(bound_queries)}"
            ).fetchone()
        num_partitions = self._spark.sparkContext.defaultParallelism
        bounds = [
            -math.inf,
            *(
                min_id + (max_id - min_id) * i // num_partitions
                for i in range(1, num_partitions)
            ),
            math.inf,
        ]
        select_list = ", ".join(
            mapping.selected.format(name) for name, mapping in types.items()
        )
        statement = (
            f"SELECT {select_list} FROM {self._name} WHERE rowid >= ? AND rowid < ?"
        )
        schema = pa.schema(
            (f"_{i}", mapping.carrier) for i, mapping in enumerate(types.values())
        )
        read_partition = partial(
            _fetch_batches,
            uri=self._uri,
            statement=statement,
            cuts=bounds,
            schema=schema,
        )
        df = self._spark.range(0, num_partitions, 1, num_partitions).mapInArrow(
            read_partition, from_arrow_schema(schema)
        )
        columns = zip(schema.names, types.items())
        return df.selectExpr(
            *(
                f"{mapping.received.format(field)} AS {name}"
                for field, (name, mapping) in columns
            )
        )

    def _stored_types(self, connection: sqlite3.Connection) -> dict[str, _TypeMapping]:
        """Return the type mapping for each existing column. Unknown types are read as strings."""
        columns = connection.execute(f"PRAGMA table_info({self._name})")
        return {
            _quote_identifier(name): _TYPES_BY_DECLARATION.get(
                dtype.upper(), _TYPES["string"]
            )
            for _, name, dtype, *_ in columns
        }

    def _schema_changes(
        self,
        types: Mapping[str, _TypeMapping],
        existing_types: Mapping[str, _TypeMapping],
    ) -> list[str]:
        new_columns = [
            f"{name} {mapping.declared}"
            for name, mapping in types.items()
            if name not in existing_types
        ]
        create = f"CREATE TABLE {self._name} ({', '.join(new_columns)}, PRIMARY KEY ({', '.join(self._key)}))"
        ddl = (
            [f"ALTER TABLE {self._name} ADD COLUMN {column}" for column in new_columns]
            if existing_types
            else [create]
        )
        return [
            *ddl,
            f"CREATE UNIQUE INDEX IF NOT EXISTS {self._null_index} ON {self._name} {self._null_keys()}",
        ]

    def _null_keys(self) -> str:
        """Build the partial index definition for keys containing nulls, which SQLite primary keys treat as distinct."""
        key_exprs = ", ".join(f"ifnull({name}, X'')" for name in self._key)
        return f"({key_exprs}) WHERE {' OR '.join(f'{name} IS NULL' for name in self._key)}"

    def _insert(self, types: Mapping[str, _TypeMapping], on_conflict: str) -> str:
        updates = [
            f"{name} = excluded.{name}"
            for name in types
            if name not in self._key and on_conflict == "update"
        ]
        action = f"UPDATE SET {', '.join(updates)}" if updates else "NOTHING"
        placeholders = ", ".join(mapping.bound for mapping in types.values())
        return f"""INSERT INTO {self._name} ({", ".join(types)}) VALUES ({placeholders})
            ON CONFLICT ({", ".join(self._key)}) DO {action} ON CONFLICT {self._null_keys()} DO {action}"""


def _write_batches(
    batches: Iterator[pa.RecordBatch], uri: str, statement: str
) -> Iterator[pa.RecordBatch]:
    """Write each batch in its own transaction, so the lock is released while the task waits for or converts rows."""
    with _connection(uri) as connection:
        connection.execute(f"PRAGMA cache_size = -{_CACHE_KIB}")
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            with connection:
                connection.executemany(statement, zip(*columns))
    return iter(())


def _fetch_batches(
    parts: Iterator[pa.RecordBatch],
    uri: str,
    statement: str,
    cuts: Sequence[float],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    with _connection(uri) as connection:
        for partition_id in (
            value for batch in parts for value in batch["id"].to_pylist()
        ):
            cursor = connection.execute(
                statement, cuts[partition_id : partition_id + 2]
            )
            while rows := cursor.fetchmany(_FETCH_ROWS):
                yield pa.record_batch(list(zip(*rows)), schema)


def _connection(uri: str, mode: str = "rw") -> closing[sqlite3.Connection]:
    """Open a connection to the database file.

    Only mode 'rwc' creates the file, so a task that can't see it fails instead of writing to a new local database.
    """
    connection = sqlite3.connect(
        f"{uri}?mode={mode}",
        timeout=_LOCK_WAIT_SECONDS,
        isolation_level="IMMEDIATE",
        uri=True,
    )
    return closing(connection)


def _quote_identifier(name: str) -> str:
    """Quote an identifier with backticks, which both Spark and SQLite accept."""
    return "`" + name.replace("`", "``") + "`"
