"""Declarative counting jobs: a list of named steps, a field to group by and a window size.

A *step* is a stateless transformation of a DataFrame of events. A *processor* handles each key's
events sequentially and keeps per-key state. The same definition runs in batch or streaming mode.
"""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from eventweir.functions.clock import MINUTE_MS
from eventweir.functions.literals import is_one_of
from eventweir.operators.processors import Processor, run_on_table
from eventweir.operators.windows import as_events, count_all, count_on_time
from eventweir.plans.processors import dedup
from eventweir.sources.inputs import RECORD_ORDER

logger = logging.getLogger(__name__)

DEFAULT_GROUP = "event_type"
# Maps the supported `group_by` values, including camelCase aliases, to column names.
GROUP_FIELDS = {
    "event_type": "event_type",
    "eventType": "event_type",
    "event_id": "event_id",
    "eventId": "event_id",
    "payload": "payload",
}


Config = Mapping[str, Any]
Transform = Callable[[DataFrame], DataFrame]


class UnknownStepError(LookupError):
    """Raised when a topology references an unregistered step."""


class StepRegistry:
    """Registry of steps and processors, preloaded with the built-ins. Registering a name again overwrites it.

    A step's `config` is passed as keyword arguments, so a misspelled or missing setting raises an error.
    """

    def __init__(self):
        self._makers: dict[str, Callable[..., Transform | Processor]] = {}
        self.register_processor("dedup", dedup)
        self.register_step("filter_by_type", filter_by_type)

    def register_step(
        self, name: str, transform: Callable[..., DataFrame]
    ) -> StepRegistry:
        """Register a stateless step. `transform(events, **config)` must return the transformed events."""

        def bind_config(**config: Any) -> Transform:
            inspect.signature(transform).bind(None, **config)
            return partial(transform, **config)

        self._makers[name] = bind_config
        return self

    def register_processor(
        self, name: str, factory: Callable[..., Processor]
    ) -> StepRegistry:
        """Register a stateful processor. `factory(**config)` must return a `Processor`."""
        self._makers[name] = factory
        return self

    def configure(self, step: Step) -> Transform | Processor:
        if step.type not in self._makers:
            raise UnknownStepError(
                f"no step is registered as {step.type!r}; known: {', '.join(sorted(self._makers))}"
            )
        try:
            return self._makers[step.type](**step.config)
        except TypeError as error:
            raise ValueError(
                f"the step {step.type!r} can't take its config: {error}"
            ) from error


def filter_by_type(events: DataFrame, allowed_types: Sequence[str] = ()) -> DataFrame:
    """Filter events to `allowed_types`. An empty list keeps all events."""
    return (
        events.where(is_one_of("event_type", allowed_types))
        if allowed_types
        else events
    )


@dataclass(frozen=True)
class Step:
    type: str
    config: Config = field(default_factory=dict)


@dataclass(frozen=True)
class Topology:
    """Runs `steps` over topic records, then counts events per `group_by` and tumbling window.

    Windows have no grace period, unless `counts_late_events` keeps them open indefinitely. `source` and
    `sink` are the CLI's default input and output locations.
    """

    name: str
    steps: Sequence[Step] = ()
    group_by: str = DEFAULT_GROUP
    window_minutes: int = 1
    counts_late_events: bool = False
    source: str | None = None
    sink: str | None = None

    def __post_init__(self):
        if self.window_minutes < 1:
            raise ValueError(
                f"topology {self.name!r} needs a window of at least one minute"
            )
        if self.group_by not in GROUP_FIELDS:
            logger.warning(
                "topology %r: unknown field %r, grouping by %s",
                self.name,
                self.group_by,
                DEFAULT_GROUP,
            )

    @classmethod
    def from_document(cls, document: Config) -> Topology:
        return cls(
            **{
                **document,
                "steps": tuple(Step(**step) for step in document.get("steps", ())),
            }
        )

    @property
    def group(self) -> str:
        return GROUP_FIELDS.get(self.group_by, DEFAULT_GROUP)

    @property
    def window_ms(self) -> int:
        return self.window_minutes * MINUTE_MS

    def resolve(self, registry: StepRegistry | None = None) -> Callable[..., DataFrame]:
        """Resolve all steps and compose them into one function that takes events and an optional processor runner."""
        resolved_steps = list(map((registry or StepRegistry()).configure, self.steps))

        def run_steps(
            events: DataFrame, run_processor: Callable[..., DataFrame] = run_on_table
        ) -> DataFrame:
            for step in resolved_steps:
                events = (
                    run_processor(events, RECORD_ORDER, step)
                    if isinstance(step, Processor)
                    else step(events)
                )
            return events

        return run_steps

    def read(
        self, records: DataFrame, registry: StepRegistry | None = None
    ) -> DataFrame:
        """Convert records to input events, dropping `payload` unless a custom registry or the grouping may need it."""
        return as_events(
            records if registry or self.group == "payload" else records.drop("payload")
        )

    def count(
        self, records: DataFrame, registry: StepRegistry | None = None
    ) -> DataFrame:
        """Run the topology on a batch of topic records. For streams, use `streaming.counts.topology_counts`."""
        processed = self.resolve(registry)(self.read(records, registry))
        if self.counts_late_events:
            return count_all(processed, self.group, self.window_ms)
        return count_on_time(processed, RECORD_ORDER, self.group, self.window_ms)


def parse_topologies(
    documents: Sequence[Config], registry: StepRegistry | None = None
) -> list[Topology]:
    """Parse and validate all topologies up front, so an invalid definition fails before any of them starts."""
    topologies = [Topology.from_document(document) for document in documents]
    names = [topology.name for topology in topologies]
    for topology in topologies:
        if names.count(topology.name) > 1:
            raise ValueError(f"several topologies are named {topology.name!r}")
        topology.resolve(registry)
    return topologies


DEDUPLICATED_COUNTS = Topology("deduplicated", [Step("dedup")])
