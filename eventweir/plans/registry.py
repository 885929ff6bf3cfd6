"""The event type registry: accepted types, their destination topics and their payload validation rules."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from eventweir.functions.literals import constant, quoted
from eventweir.operators.relational import union_by_name, summarize
from eventweir.operators.skew import attach
from eventweir.sources.files import read_document
from eventweir.sources.inputs import SCHEMAS, Inputs, resolve_input_path, read_table
from eventweir.sources.scratch import materialize

DEFAULT_TOPIC = "events.raw"
MAX_INLINE_TYPES = 500

_ENTRY_SCHEMA = """STRUCT<topic: STRING, rules: ARRAY<STRUCT<rule_no: INT, field: STRING, required: BOOLEAN, max_length: INT>>,
    processor: STRING>"""
_ACTIVE_RULES = """filter(
    transform(coalesce(payload_validation, array()), (rule, place) -> named_struct(
        'rule_no', place + 1,
        'field', rule.field,
        'required', coalesce(rule.required, false),
        'max_length', IF(rule.max_length > 0, rule.max_length, NULL))),
    rule -> rule.field IS NOT NULL)"""


class RegistryError(ValueError):
    """Raised when the registry is invalid."""


@dataclass(frozen=True)
class Registry:
    """A validated registry. `types` has one row per `event_type` with its `topic`, `rules` and `processor`.

    A registry of up to `MAX_INLINE_TYPES` types is inlined in the query as a literal; a larger one is joined.
    In both cases, a running stream keeps using the registry snapshot that it started with.
    """

    types: DataFrame
    _inline: dict[str, dict] | None

    @classmethod
    def load(cls, spark: SparkSession, inputs: Inputs) -> Registry:
        """Load the registry from the job's `event_types` input: a table, or a YAML or JSON file."""
        path = resolve_input_path(inputs, "event_types")
        if path.endswith((".yaml", ".yml", ".json")):
            return cls.from_document(spark, read_document(spark, path))
        return cls.from_entries(read_table(spark, inputs, "event_types"))

    @classmethod
    def from_document(cls, spark: SparkSession, document: dict) -> Registry:
        """Build a registry from a mapping whose `event_types` key lists the entries in order."""
        entries = [
            {**entry, "entry_no": entry_no}
            for entry_no, entry in enumerate(document["event_types"] or [], 1)
        ]
        return cls.from_entries(spark.createDataFrame(entries, SCHEMAS["event_types"]))

    @classmethod
    def from_entries(cls, entries: DataFrame) -> Registry:
        """Build a registry from a table of entries, keeping only the last entry for each name.

        Raises `RegistryError` if any entry lacks a name or topic, even one that a later entry supersedes.
        """
        latest_entries = summarize(
            entries,
            ["name AS event_type"],
            f"max_by(struct(topic, {_ACTIVE_RULES} AS rules, custom_processor AS processor), entry_no) AS entry",
            "min(entry_no) FILTER (WHERE coalesce(name, '') = '' OR coalesce(topic, '') = '') AS faulty",
        )
        serialized = latest_entries.selectExpr(
            "event_type", "faulty", "to_json(entry) AS entry"
        )
        head = serialized.orderBy(asc_nulls_last("faulty"), "event_type").take(
            MAX_INLINE_TYPES + 1
        )
        if head and head[0].faulty is not None:
            missing_field = "topic" if head[0].event_type else "name"
            raise RegistryError(
                f"entry {head[0].faulty} of the event type registry has no {missing_field}"
            )
        types = latest_entries.selectExpr("event_type", "entry.*")
        if len(head) > MAX_INLINE_TYPES:
            return cls(materialize(types), None)
        return cls(types, {row.event_type: json.loads(row.entry) for row in head})

    def extended(self, names: DataFrame, topic: str = DEFAULT_TOPIC) -> Registry:
        """Return a new registry with each non-empty, unregistered `name` added as a type without rules."""
        existing = self.types.selectExpr(
            "1L AS entry_no",
            "event_type AS name",
            "topic",
            "rules AS payload_validation",
            "processor AS custom_processor",
        )
        candidates = names.where("name != ''").selectExpr(
            "0L AS entry_no", "name", f"{quoted(topic)} AS topic"
        )
        return Registry.from_entries(union_by_name([existing, candidates]))

    def describe(self, events: DataFrame) -> DataFrame:
        """Enrich events with `topic`, `rules` and `processor` by `event_type`; all are null for unknown types."""
        if self._inline is None:
            return attach(events, self.types, ["event_type"])
        enriched = events.selectExpr(
            "*",
            f"{constant(self._inline, f'MAP<STRING, {_ENTRY_SCHEMA}>')}[event_type] AS _entry",
        )
        return enriched.selectExpr("* EXCEPT (_entry)", "_entry.*")
