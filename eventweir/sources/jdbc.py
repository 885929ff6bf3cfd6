"""Primary-key tables for serving events and counts from a SQL database.

Spark's JDBC writer can't upsert. Rows are therefore loaded in parallel into a staging table and
merged into the target in one transaction, which also makes a write atomic and safe to retry.

The SQL targets PostgreSQL. Derby, which is bundled with Spark, has its own statements for local
testing. It ignores trailing spaces and can't index long strings, so its primary key is a hash of the key.
A `sqlite:PATH` URL refers to a database file that tasks access without JDBC or staging; see `sqlite`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventweir.sources import sqlite

# Rows per INSERT batch, and the maximum number of concurrent write connections.
BATCH_ROWS = 5000
CONNECTIONS = 12

_DIGEST_COLUMN = "key_digest"
_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
}
_POSTGRES_TYPES = _TYPES | {"string": "TEXT", "timestamp": "TIMESTAMPTZ"}
_DERBY_TYPES = _TYPES | {"string": "CLOB", "timestamp": "TIMESTAMP"}
_DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


class DatabaseTable:
    """The table `name` with primary key `key`. The first write creates it, and later writes add any new columns."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        key: Sequence[str],
        properties: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._url = url
        self._name = name
        self._key = list(key)
        self._is_derby = url.startswith("jdbc:derby:")
        self._properties = ({"driver": _DERBY_DRIVER} if self._is_derby else {}) | dict(
            properties or {}
        )
        self._in_file = (
            sqlite.SqliteTable(spark, url, name, key)
            if url.startswith(sqlite.SCHEME)
            else None
        )

    def write(self, df: DataFrame, on_conflict: str = "ignore") -> None:
        """Write `df`, which must have unique keys.

        `on_conflict` controls how existing keys are handled: 'error' fails, 'ignore' skips and 'update' upserts.
        """
        if on_conflict not in ("error", "ignore", "update"):
            raise ValueError(
                f"on_conflict is 'error', 'ignore' or 'update', not {on_conflict!r}"
            )
        if self._in_file:
            self._in_file.write(df, on_conflict)
            return
        types = {
            name: (_DERBY_TYPES if self._is_derby else _POSTGRES_TYPES)[dtype]
            for name, dtype in df.dtypes
        }
        if self._is_derby:
            df = df.selectExpr(
                "*",
                f"sha2(to_json(struct({', '.join(self._key)})), 256) AS {_DIGEST_COLUMN}",
            )
            types[_DIGEST_COLUMN] = "CHAR(64) PRIMARY KEY"
        staging = _quote_identifier(f"staging_{uuid4().hex}")
        self._execute(
            *self._schema_changes(types),
            f"CREATE TABLE {staging} ({_column_definitions(types)})",
        )
        try:
            writer = df.write.options(batchsize=BATCH_ROWS, numPartitions=CONNECTIONS)
            writer.jdbc(self._url, staging, "append", self._properties)
            self._execute(*self._moves(staging, df.columns, on_conflict))
        finally:
            self._execute(f"DROP TABLE {staging}")

    def read(self) -> DataFrame:
        """Read the whole table. JDBC reads are split into 16 partitions by key hash."""
        if self._in_file:
            return self._in_file.read()
        key_expr = f"concat({', '.join(map(_quote_identifier, self._key))})"
        digest = (
            _quote_identifier(_DIGEST_COLUMN) if self._is_derby else f"md5({key_expr})"
        )
        predicates = [f"{digest} LIKE '{digit:x}%'" for digit in range(16)]
        properties = {"fetchsize": str(BATCH_ROWS), **self._properties}
        df = self._spark.read.jdbc(
            self._url,
            _quote_identifier(self._name),
            predicates=predicates,
            properties=properties,
        )
        return df.drop(_DIGEST_COLUMN)

    def _schema_changes(self, types: Mapping[str, str]) -> list[str]:
        target = _quote_identifier(self._name)
        existing_columns = self._stored_columns()
        if not existing_columns:
            key_clause = (
                ""
                if self._is_derby
                else f", PRIMARY KEY ({', '.join(map(_quote_identifier, self._key))})"
            )
            return [f"CREATE TABLE {target} ({_column_definitions(types)}{key_clause})"]
        new_columns = (
            _column_definitions({name: dtype})
            for name, dtype in types.items()
            if name not in existing_columns
        )
        return [f"ALTER TABLE {target} ADD COLUMN {column}" for column in new_columns]

    def _moves(
        self, staging: str, columns: Sequence[str], on_conflict: str
    ) -> list[str]:
        target = _quote_identifier(self._name)
        column_list = ", ".join(map(_quote_identifier, columns))
        digest = _quote_identifier(_DIGEST_COLUMN)
        # Deduplicate, since a retried task may have staged its rows twice.
        insert = f"INSERT INTO {target} ({column_list}) SELECT {'' if self._is_derby else 'DISTINCT '}{column_list} FROM {staging}"
        if on_conflict == "error":
            return [insert]
        if self._is_derby:
            delete_table, lookup_table = (
                (staging, target) if on_conflict == "ignore" else (target, staging)
            )
            # Derby would rewrite an equality as a join and, without statistics, choose a scan over an index lookup.
            match_count_sql = f"SELECT count(*) FROM {lookup_table} WHERE {lookup_table}.{digest} = {delete_table}.{digest}"
            return [f"DELETE FROM {delete_table} WHERE ({match_count_sql}) > 0", insert]
        update_columns = [
            _quote_identifier(name)
            for name in columns
            if name not in self._key and on_conflict == "update"
        ]
        action = (
            f"UPDATE SET {', '.join(f'{name} = EXCLUDED.{name}' for name in update_columns)}"
            if update_columns
            else "NOTHING"
        )
        return [
            f"{insert} ON CONFLICT ({', '.join(map(_quote_identifier, self._key))}) DO {action}"
        ]

    def _stored_columns(self) -> set[str]:
        with self._connection() as connection:
            result_set = connection.getMetaData().getColumns(
                None, connection.getSchema(), self._name, None
            )
            names = set()
            while result_set.next():
                if result_set.getString("TABLE_NAME") == self._name:
                    names.add(result_set.getString("COLUMN_NAME"))
            return names

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self._spark._jvm
        java_properties = self._spark._jvm.java.util.Properties()
        for name, value in self._properties.items():
            java_properties.setProperty(name, value)
        if "driver" in self._properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self._properties["driver"]
            )
        connection = jvm.java.sql.DriverManager.getConnection(
            self._url, java_properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _column_definitions(types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_identifier(name)} {dtype}" for name, dtype in types.items()
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
