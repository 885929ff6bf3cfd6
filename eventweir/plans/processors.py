"""Built-in processors, which also serve as examples: each is a factory that builds a `Processor` from a step's config."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from eventweir.functions.clock import HOUR_MS
from eventweir.operators.dedup import drop_repeats
from eventweir.operators.processors import Processor, first_only, unless_repeat
from eventweir.sources.inputs import RECORD_ORDER


def dedup(horizon_hours: float = 24) -> Processor:
    """Deduplicate events by id within `horizon_hours` of event time."""
    horizon_ms = int(horizon_hours * HOUR_MS)
    batch_dedup = partial(drop_repeats, order=RECORD_ORDER, horizon_ms=horizon_ms)
    return Processor(
        ["event_id"],
        partial(unless_repeat, horizon=horizon_ms),
        ["occurred_at"],
        batch_dedup,
    )


def first_sighting(keys: Sequence[str]) -> Processor:
    """Keep only the first event for each combination of `keys`, a list of SQL expressions."""
    return Processor(keys, first_only, same_if=[])
