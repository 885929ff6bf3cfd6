"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventweir.sources.inputs import SCHEMAS

START = datetime(2025, 1, 20, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def record(offset: int, **fields) -> dict:
    """Build a topic record whose append time increases with its offset. By default, all records are the same event."""
    metadata = {"partition_id": 0, "record_offset": offset, "appended_at": at(offset)}
    return {
        **metadata,
        "event_id": "e",
        "event_type": "click",
        "occurred_at": 0,
        "payload": "{}",
        **fields,
    }


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is DDL or the name of an input table; omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only `columns` if given."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def evaluate(spark: SparkSession, expression: str, texts: list[str | None]) -> list:
    """Evaluate a SQL expression over the column `text` for each of `texts`, preserving input order."""
    indexed_df = create_df(spark, "n INT, text STRING", enumerate(texts)).repartition(1)
    return [
        value
        for _, value in collect_sorted_rows(indexed_df, "n", f"{expression} AS value")
    ]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, json_columns: Iterable[str] = ()
) -> None:
    """Assert equal column names and rows, ignoring row order. Compare floats within 1e-9 and `json_columns` as parsed JSON."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        _normalize_rows(table, set(json_columns)) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_rows(table: pa.Table, json_columns: set[str]) -> list[tuple]:
    def normalize_column(name: str) -> list:
        column = table[name]
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        return (
            [_normalize_json(text) for text in values]
            if name in json_columns
            else values
        )

    return sorted(zip(*map(normalize_column, table.column_names)), key=_sort_key)


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
