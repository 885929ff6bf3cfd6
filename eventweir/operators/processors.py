"""Stateful processors that handle each key's rows sequentially.

The module is pickled by value so that executors don't need the package installed. Code that runs on
executors must not depend on the rest of the package.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import BinaryType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

StateUpdateFn = Callable[[dict, Any], tuple[dict | None, Any]]


@dataclass(frozen=True)
class Processor:
    """A stateful transformation over rows grouped by `keys`, a list of SQL expressions.

    `advance(row, state)` is called in arrival order, with each key's state initially None. It returns
    the output row (with the same columns, or None to drop it) and the updated state.
    Optionally, `same_if` lists deduplication columns: a row that matches an earlier row of its key on
    them may be dropped before `advance` is called. `on_table` is an optional, faster batch equivalent.
    """

    keys: Sequence[str]
    advance: StateUpdateFn
    same_if: Sequence[str] | None = None
    on_table: Callable[[DataFrame], DataFrame] | None = None


def run_on_table(
    rows: DataFrame, order: Sequence[str], processor: Processor
) -> DataFrame:
    """Apply a processor to a batch DataFrame. Rows are read incrementally, so no group has to fit in memory."""
    if processor.on_table:
        return processor.on_table(rows)
    keyed, arrival = _with_key_and_order(rows, order, processor)
    sorted_rows = (
        keyed.repartition("_key").sortWithinPartitions("_key", *arrival).drop(*arrival)
    )
    return sorted_rows.mapInArrow(
        partial(_process_sorted_batches, advance=processor.advance), rows.schema
    )


def run_on_stream(
    rows: DataFrame,
    order: Sequence[str],
    processor: Processor,
    buckets: int,
    ttl_seconds: float | None,
) -> DataFrame:
    """Apply a processor to a streaming DataFrame, keeping per-key state in Spark's state store.

    Keys are hashed into `buckets` store entries, since fetching an entry costs far more than processing a row.
    State expires `ttl_seconds` after its key last emitted a row; None disables expiry.
    """
    keyed, arrival = _with_key_and_order(rows, order, processor)
    if processor.same_if is not None:
        keyed = keyed.mapInArrow(
            partial(
                _deduplicate_within_batches,
                same=["_key", *processor.same_if],
                arrival=arrival,
            ),
            keyed.schema,
        )
    now = "unix_millis(current_timestamp()) AS _now"
    bucketed = keyed.selectExpr("*", f"pmod(xxhash64(_key), {buckets}) AS _bucket", now)
    ttl_ms = math.inf if ttl_seconds is None else 1000 * ttl_seconds
    state_processor = _BucketedStateProcessor(
        processor.advance, rows.columns, arrival, ttl_ms
    )
    return bucketed.groupBy("_bucket").transformWithState(
        state_processor, rows.schema.toNullable(), "Append", "None"
    )


def first_only(row: dict, is_known: bool | None) -> tuple[dict | None, bool]:
    """Emit only the first row for each key."""
    return None if is_known else row, True


def unless_repeat(
    event: dict, cells: dict | None, horizon: int
) -> tuple[dict | None, dict]:
    """Emit an event unless a retained event occurred at most `horizon` before it.

    Time is bucketed by `horizon`. Only the earliest retained timestamp in the event's bucket and the
    latest in the previous bucket need checking, so `cells` stores just (earliest, latest) per bucket.
    """
    cells, time = cells or {}, event["occurred_at"]
    earliest, latest = cells.get(time // horizon, (math.inf, time))
    if (
        earliest <= time
        or cells.get(time // horizon - 1, (0, -math.inf))[1] >= time - horizon
    ):
        return None, cells
    cells[time // horizon] = time, latest
    return event, cells


def with_increase(sample: dict, last: tuple | None) -> tuple[dict, tuple]:
    """Set a counter sample's `increase` since the last sample, or `is_late` if it arrived out of order.

    A sample with the same timestamp may raise the last value, in which case only the difference is counted.
    """

    def compute_increase(value: float, previous_value: float) -> float:
        return value if value < previous_value else value - previous_value

    timestamp, value = sample["instant"], sample["value"]
    if last is None:
        return sample, (timestamp, value, None)
    last_timestamp, last_value, baseline = last
    if timestamp < last_timestamp:
        return sample | {"is_late": True}, last
    if timestamp > last_timestamp:
        return sample | {"increase": compute_increase(value, last_value)}, (
            timestamp,
            value,
            last_value,
        )
    value = max(value, last_value)
    increase = (
        None
        if baseline is None
        else compute_increase(value, baseline) - compute_increase(last_value, baseline)
    )
    return sample | {"increase": increase}, (timestamp, value, baseline)


class _BucketedStateProcessor(StatefulProcessor):
    def __init__(
        self,
        advance: StateUpdateFn,
        columns: Sequence[str],
        arrival: Sequence[str],
        ttl_ms: float,
    ):
        self._advance = advance
        self._columns = columns
        self._arrival = arrival
        self._ttl_ms = ttl_ms

    def init(self, handle) -> None:
        self._stored = handle.getValueState(
            "memories", StructType([StructField("pickled", BinaryType())])
        )

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        sorted_rows = sorted(
            (row.asDict() for row in rows), key=itemgetter(*self._arrival)
        )
        now = sorted_rows[0]["_now"]
        serialized = self._stored.get()
        make_row = Row(*self._columns)
        stored_states = pickle.loads(serialized[0]) if serialized else {}
        states = {
            state_key: entry
            for state_key, entry in stored_states.items()
            if now - entry[0] < self._ttl_ms
        }
        for row in sorted_rows:
            ttl_start, state = states.get(row["_key"], (now, None))
            output_row, state = self._advance(
                {name: row[name] for name in self._columns}, state
            )
            states[row["_key"]] = ttl_start if output_row is None else now, state
            if output_row is not None:
                yield make_row(*(output_row[name] for name in self._columns))
        self._stored.update((pickle.dumps(states),))


def _with_key_and_order(
    rows: DataFrame, order: Sequence[str], processor: Processor
) -> tuple[DataFrame, list[str]]:
    arrival = [f"_arrival_{n}" for n in range(len(order))]
    key = f"to_json(array({', '.join(f'string({expr})' for expr in processor.keys)})) AS _key"
    return (
        rows.selectExpr(
            "*", key, *(f"{expr} AS {name}" for expr, name in zip(order, arrival))
        ),
        arrival,
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], same: list[str], arrival: list[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on the `same` columns, keeping the first arrival, to reduce shuffle for hot keys."""
    for batch in batches:
        sorted_batch = batch.sort_by([(name, "ascending") for name in arrival])
        indexed = pa.table(sorted_batch.select(same)).append_column(
            "_row", pa.array(range(len(batch)), pa.int64())
        )
        first_rows = indexed.group_by(same, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield sorted_batch.take(first_rows["_row_min"].combine_chunks())


def _process_sorted_batches(
    batches: Iterator[pa.RecordBatch], advance: StateUpdateFn
) -> Iterator[pa.RecordBatch]:
    key = state = None
    for batch in batches:
        output_rows = []
        for row in batch.to_pylist():
            last_key, key = key, row.pop("_key")
            output_row, state = advance(row, state if key == last_key else None)
            output_rows += [] if output_row is None else [output_row]
        yield pa.RecordBatch.from_pylist(output_rows, batch.drop_columns("_key").schema)
