"""User-defined rules: chains that accept or reject events, and request rules that run during ingestion."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from eventweir.functions.literals import is_one_of, quoted

DEDUP_PRIORITY = 50


@dataclass(frozen=True)
class Rule:
    """Short-circuits the chain for events that match the SQL predicate `condition`. A null result is not a match."""

    name: str
    priority: int
    condition: str
    accepts: bool = False


@dataclass(frozen=True)
class RequestRule:
    """An ingestion rule, applied to requests that match `condition` and have no response yet.

    `rewrite` maps columns to the SQL expressions that overwrite them. Setting `status` also produces a
    response: the request is rejected if `error` is set, and otherwise accepted but not published. The
    built-in checks have priorities 10 (envelope), 20 (type), 30 (payload) and 40 (enrichment), and run
    first on ties. Rules with priority 10 or above can use `event_id`, `event_type`, `occurred_at` and `payload`.
    """

    name: str
    priority: int
    condition: str = "true"
    rewrite: Mapping[str, str] = field(default_factory=dict)
    status: int | None = None
    error: str | None = None

    def __post_init__(self):
        if self.priority >= DEDUP_PRIORITY:
            raise ValueError(
                f"the rule {self.name!r} must run before deduplication, below {DEDUP_PRIORITY}"
            )
        if self.status is None and (self.error or not self.rewrite):
            raise ValueError(
                f"the rule {self.name!r} needs a status, or else something to rewrite and no error"
            )


class RuleChain:
    """Evaluates rules by ascending priority until one matches, breaking ties by registration order.

    The chain compiles to a single CASE expression, so expensive rules run only if no earlier rule matched.
    """

    def __init__(self, rules: Iterable[Rule] = ()):
        self._rules: list[Rule] = []
        for rule in rules:
            self.register(rule)

    def register(self, rule: Rule) -> RuleChain:
        if any(existing.name == rule.name for existing in self._rules):
            raise ValueError(f"the chain already has a rule named {rule.name!r}")
        self._rules.append(rule)
        return self

    def apply(self, events: DataFrame) -> DataFrame:
        """Add `decided_by` (the name of the first matching rule, or null) and `accepted`."""
        sorted_rules = sorted(self._rules, key=lambda rule: rule.priority)
        branches = " ".join(
            f"WHEN ({rule.condition}) THEN {quoted(rule.name)}" for rule in sorted_rules
        )
        first_match = f"CASE {branches} END" if branches else "CAST(NULL AS STRING)"
        is_rejected = is_one_of(
            "decided_by", (rule.name for rule in sorted_rules if not rule.accepts)
        )
        evaluated = events.selectExpr("*", f"{first_match} AS decided_by")
        return evaluated.selectExpr("*", f"({is_rejected}) IS NOT TRUE AS accepted")
