"""Versioned output tables with atomic commits, built on plain Spark writes and manifest files.

Every write goes to new `commit=ID` directories and then publishes a manifest under `_versions` that
lists the table's active directories. Readers never see partial writes, a failed write leaves the
table unchanged and no files are overwritten. The manifest also records each stream's last micro-batch,
which makes batch replays idempotent. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from eventweir.sources.files import Folder

VERSIONS_DIR = "_versions"
_COMMIT = "commit"
# Retention for in-flight readers: a version's directories may be deleted after this many further commits.
_VERSIONS_KEPT_FOR_READERS = 10


class IntegrityError(RuntimeError):
    """Raised when a table's contents fail an integrity check."""


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch by stream and batch number."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    columns: list[dict] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    partition_columns: list[str] = field(default_factory=list)

    def contains(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and self.last_batches.get(batch_id.stream, -1) >= batch_id.number
        )


class Table:
    """A versioned table at `path`, created on first write.

    With `partition_by`, each value of that column has its own top-level directory. `sort_by` sorts
    the rows within each file to enable data skipping on those columns. An existing table keeps
    its partitioning, so readers need only its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._sort_by = sort_by
        self._file_format = file_format
        self._write_options = write_options or {}
        self._root = Folder(spark, path)
        self._newest_seen = _Version()
        self._published_here: deque[_Version] = deque()
        self._written_here: set[str] = set()
        version = self._latest()
        if not version.number and self._root.count("*.parquet"):
            raise IntegrityError(
                f"{self._root.path} holds plain Parquet files; start a table from a copy of them"
            )
        self._partition_columns = version.partition_columns or (
            [partition_by] if partition_by else []
        )

    def commits(self) -> int:
        """Return the number of commits to the table."""
        return self._latest().number

    def exists(self) -> bool:
        return self.commits() > 0

    def contains(self, batch_id: BatchId | None) -> bool:
        """Return whether a micro-batch has already been committed to this table."""
        return self._latest().contains(batch_id)

    def read(self) -> DataFrame:
        """Read the latest version. Columns added by schema evolution are null in older rows."""
        if (df := self.read_if_present()) is None:
            raise FileNotFoundError(f"no table at {self._root.path}")
        return df

    def read_if_present(
        self, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Read the latest version, optionally limited to `partitions`. Return None if the table doesn't exist."""
        version = self._latest()
        dirs = [
            name
            for name in version.folders
            if partitions is None or _partition_value(name) in partitions
        ]
        return self._scan(version.columns, dirs) if version.number else None

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Append `df`, adding any new columns to the table schema.

        Return the appended rows read back from storage, or `df` itself if the batch was already committed.
        """
        version = self._latest()
        if version.contains(batch_id):
            return df
        columns = _merge_columns(version.columns, df.schema)
        new_dirs = self._write(version, df)
        self._publish(version, columns, version.folders + new_dirs, batch_id)
        return self._scan(columns, new_dirs)

    def replace(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        check: Callable[[DataFrame], None] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table, or only the given `partitions`, and return the rows as `append` does.

        `check` validates the written rows before they are visible to readers, and can raise to abort the commit.
        """
        version = self._latest()
        if version.contains(batch_id):
            return df
        retained_dirs = [
            name
            for name in version.folders
            if partitions is not None and _partition_value(name) not in partitions
        ]
        columns = _merge_columns(version.columns if retained_dirs else [], df.schema)
        new_dirs = self._write(version, df)
        written_df = self._scan(columns, new_dirs)
        if check:
            check(written_df)
        self._publish(version, columns, retained_dirs + new_dirs, batch_id)
        return written_df

    def drop_partitions(self, is_expired: Callable[[str], bool]) -> None:
        """Drop the partitions whose value satisfies `is_expired`. No data is rewritten."""
        if not self._partition_columns:
            raise ValueError(f"the table at {self._root.path} has no partitions")
        version = self._latest()
        retained_dirs = [
            name for name in version.folders if not is_expired(_partition_value(name))
        ]
        if retained_dirs != version.folders:
            self._publish(version, version.columns, retained_dirs)
            self._tidy(versions_kept=1)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded, expired and uncommitted data.

        Data left by earlier runs is not cleaned up automatically and must be deleted by the caller.
        """
        active_dirs = set(self._latest().folders)
        return [
            f"{self._root.path}/{name}"
            for name in self._commit_folders("*")
            if name not in active_dirs
        ]

    def _latest(self) -> _Version:
        cached_version = self._newest_seen.number
        if self._root.has(_version_file(cached_version + 1)) or not self._root.has(
            _version_file(cached_version)
        ):
            for name in self._root.find(f"{VERSIONS_DIR}/*.json")[-1:]:
                self._newest_seen = _Version(**json.loads(self._root.read_text(name)))
        return self._newest_seen

    def _commit_folders(self, commit_id: str) -> list[str]:
        return self._root.find(
            "".join(f"{column}=*/" for column in self._partition_columns)
            + f"{_COMMIT}={commit_id}"
        )

    def _write(self, base_version: _Version, df: DataFrame) -> list[str]:
        commit_id = f"v{base_version.number + 1:010d}-{uuid4().hex[:12]}"
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_columns, *self._sort_by)
        if self._partition_columns:
            commit_df = df.selectExpr("*", f"'{commit_id}' AS {_COMMIT}")
            writer = commit_df.write.mode("append").partitionBy(
                *self._partition_columns, _COMMIT
            )
            path = self._root.path
        else:
            writer = df.write
            path = f"{self._root.path}/{_COMMIT}={commit_id}"
        writer.save(path, self._file_format, **self._write_options)
        dirs = self._commit_folders(commit_id)
        self._written_here.update(dirs)
        return dirs

    def _publish(
        self,
        base_version: _Version,
        columns: list[dict],
        dirs: list[str],
        batch_id: BatchId | None = None,
    ) -> None:
        last_batches = base_version.last_batches | (
            {batch_id.stream: batch_id.number} if batch_id else {}
        )
        version = _Version(
            base_version.number + 1,
            columns,
            dirs,
            last_batches,
            self._partition_columns,
        )
        self._root.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._newest_seen = version
        self._published_here.append(version)
        self._tidy(_VERSIONS_KEPT_FOR_READERS)

    def _tidy(self, versions_kept: int) -> None:
        """Delete old manifests and the directories only they reference, limited to those this instance wrote."""
        while len(self._published_here) > versions_kept:
            oldest = self._published_here.popleft()
            self._root.remove(_version_file(oldest.number))
            for data_dir in self._written_here.intersection(oldest.folders).difference(
                self._published_here[0].folders
            ):
                self._root.remove(data_dir)
                self._written_here.remove(data_dir)

    def _scan(self, columns: list[dict], dirs: list[str]) -> DataFrame:
        schema = StructType(list(map(StructField.fromJson, columns)))
        if not dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        read_schema = StructType([*schema, StructField(_COMMIT, StringType())])
        reader = (
            self.spark.read.format(self._file_format)
            .schema(read_schema)
            .option("basePath", self._root.path)
        )
        df = reader.load([f"{self._root.path}/{data_dir}" for data_dir in dirs])
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at `path`."""
    return Table(spark, path).read()


def save(df: DataFrame, path: str, **table_options) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the rows read back from storage."""
    return Table(df.sparkSession, path, **table_options).replace(df)


def get_or_create_table(df: DataFrame, path: str, **table_options) -> Table:
    """Return the table at `path`, initializing it from `df` if it doesn't exist yet."""
    table = Table(df.sparkSession, path, **table_options)
    if not table.exists():
        table.replace(df)
    return table


def _version_file(version_number: int) -> str:
    return f"{VERSIONS_DIR}/{version_number:010d}.json"


def _partition_value(data_dir: str) -> str:
    return unquote(data_dir.partition("/")[0].partition("=")[2])


def _merge_columns(
    existing_columns: list[dict], incoming_schema: StructType
) -> list[dict]:
    """Merge schemas by appending new columns. Existing columns are never dropped, and type changes are rejected."""
    types = {
        column["name"]: StructField.fromJson(column).dataType.simpleString()
        for column in existing_columns
    }
    for column in incoming_schema:
        incoming_type = column.dataType.simpleString()
        if types.get(column.name, incoming_type) != incoming_type:
            raise ValueError(
                f"column {column.name} is stored as {types[column.name]}, not {incoming_type}"
            )
    new_columns = [
        StructField(column.name, column.dataType)
        for column in incoming_schema
        if column.name not in types
    ]
    return existing_columns + [column.jsonValue() for column in new_columns]
