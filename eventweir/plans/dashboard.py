"""Declarative dashboards: each panel specifies metric operators and their arguments.

An expression is a mapping with an `op` and that operator's arguments; `of`, `left` and `right`
hold nested expressions. Every expression yields rows of (`labels`, `tick`, `value`).

    {"op": "rate", "metric": M, "where": {label: regex}, "by": [label], "seconds": 30}
    {"op": "current", "metric": M, "where": {label: regex}, "by": [label]}
    {"op": "quantile", "metric": M, "q": 0.95, "where": {label: regex}, "by": [label], "seconds": 30}
    {"op": "ratio", "left": E, "right": E}
    {"op": "scale", "of": E, "factor": 100}
    {"op": "first_present", "of": [E, ...]}
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from eventweir.functions.clock import SECOND_US, ceil_to
from eventweir.functions.literals import is_one_of, quoted
from eventweir.operators import metrics
from eventweir.operators.relational import union_by_name, summarize
from eventweir.sources.scratch import materialize

Expression = Mapping[str, Any]
Matchers = Mapping[str, str] | None


class _Evaluator:
    """Evaluates `expressions` over metric samples, computing shared intermediate results only once."""

    def __init__(self, samples: DataFrame, expressions: Sequence[Expression]):
        self._samples = samples
        self._selectors = list(_selectors(expressions))
        operators = [
            self.rate,
            self.current,
            self.quantile,
            self.ratio,
            self.scale,
            self.first_present,
        ]
        self._operators = {operator.__name__: operator for operator in operators}

    def evaluate(self, expression: Expression) -> DataFrame:
        arguments = dict(expression)
        name = arguments.pop("op", None)
        if name not in self._operators:
            raise ValueError(
                f"unknown metric operator {name!r}; known: {', '.join(self._operators)}"
            )
        return self._operators[name](**arguments)

    def rate(
        self,
        metric: str,
        where: Matchers = None,
        by: Sequence[str] = (),
        seconds: int = metrics.RATE_SECONDS,
    ) -> DataFrame:
        """Sum a counter's per-second rate across series, grouped by the `by` labels."""
        increases = metrics.explode_rate_ticks(
            _select_series(self._increases, metric, where), seconds
        )
        return summarize(
            increases,
            [f"{_legend_expr(by)} AS labels", "tick"],
            f"sum(increase) / {int(seconds)} AS value",
        )

    def current(
        self, metric: str, where: Matchers = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Sum the latest value of each series, grouped by the `by` labels."""
        values = _select_series(self._current_values, metric, where)
        return summarize(
            values, [f"{_legend_expr(by)} AS labels", "tick"], "sum(value) AS value"
        )

    def quantile(
        self,
        metric: str,
        q: float,
        where: Matchers = None,
        by: Sequence[str] = (),
        seconds: int = metrics.RATE_SECONDS,
    ) -> DataFrame:
        """Estimate quantile `q` of a cumulative histogram over a trailing window of `seconds`."""
        buckets = _select_series(self._increases, metric, where)
        return metrics.histogram_quantiles(
            buckets, {"labels": _legend_expr(by)}, seconds, value=q
        )

    def ratio(self, left: Expression, right: Expression) -> DataFrame:
        """Divide `left` by `right`, joining on labels and tick. Unmatched rows and zero divisors are dropped."""
        divisors = (
            self.evaluate(right)
            .where("value != 0")
            .withColumnRenamed("value", "divisor")
        )
        joined = self.evaluate(left).join(divisors, ["labels", "tick"])
        return joined.selectExpr("labels", "tick", "value / divisor AS value")

    def scale(self, of: Expression, factor: float) -> DataFrame:
        return self.evaluate(of).selectExpr(
            "labels", "tick", f"value * {float(factor)}D AS value"
        )

    def first_present(self, of: Sequence[Expression]) -> DataFrame:
        """For each tick and label set, return the value of the first expression that has one."""
        candidates = union_by_name(
            self.evaluate(expr).selectExpr("*", f"{i} AS place")
            for i, expr in enumerate(of)
        )
        return summarize(
            candidates, ["labels", "tick"], "min_by(value, place) AS value"
        )

    @cached_property
    def _increases(self) -> DataFrame:
        """Counter increases pre-aggregated per second of scrape time, which is lossless for whole-second ranges."""
        rounded_time = f"timestamp_micros({ceil_to('unix_micros(scraped_at)', SECOND_US)}) AS scraped_at"
        increases = metrics.compute_counter_increases(
            self._samples_for("rate", "quantile")
        )
        return materialize(
            summarize(
                increases,
                [*self._coarse_series(), rounded_time],
                "sum(increase) AS increase",
            )
        )

    @cached_property
    def _current_values(self) -> DataFrame:
        with_validity = metrics.with_valid_until(self._samples_for("current"))
        pruned = with_validity.selectExpr(
            *self._coarse_series(), "scraped_at", "valid_until", "value"
        )
        tick_values = metrics.explode_valid_ticks(pruned)
        return materialize(
            summarize(tick_values, [*metrics.SERIES, "tick"], "sum(value) AS value")
        )

    def _coarse_series(self) -> list[str]:
        """Return series key expressions that drop labels no panel uses, to reduce cardinality."""
        used_labels = {
            name
            for selector in self._selectors
            for clause in ("where", "by")
            for name in selector.get(clause) or ()
        }
        return [
            "metric",
            f"filter(labels, entry -> {is_one_of('entry.name', sorted({'le', *used_labels}))}) AS labels",
        ]

    def _samples_for(self, *operators: str) -> DataFrame:
        metric_names = {
            selector["metric"]
            for selector in self._selectors
            if selector.get("op") in operators
        }
        return metrics.filter_metrics(self._samples, *sorted(metric_names))


def evaluate_dashboard(samples: DataFrame, dashboard: Mapping[str, Any]) -> DataFrame:
    """Return the data points of all `panels`, each of which has a `title` and an `expression`."""
    evaluator = _Evaluator(
        samples, [panel["expression"] for panel in dashboard["panels"]]
    )
    return union_by_name(
        evaluator.evaluate(panel["expression"]).selectExpr(
            f"{quoted(panel['title'])} AS panel", "*"
        )
        for panel in dashboard["panels"]
    )


def _selectors(node: Any) -> Iterator[Expression]:
    """Recursively yield the expressions that reference a metric."""
    if isinstance(node, Mapping) and "metric" in node:
        yield node
    elif isinstance(node, Mapping | list | tuple):
        for child in node.values() if isinstance(node, Mapping) else node:
            yield from _selectors(child)


def _select_series(series: DataFrame, metric: str, matchers: Matchers) -> DataFrame:
    anchored_patterns = {
        name: rf"\A(?:{regex})\z" for name, regex in (matchers or {}).items()
    }
    predicates = (
        f"{metrics.label(name)} RLIKE {quoted(pattern)}"
        for name, pattern in anchored_patterns.items()
    )
    return series.where(" AND ".join([f"metric = {quoted(metric)}", *predicates]))


def _legend_expr(label_names: Sequence[str]) -> str:
    pairs = (
        f"concat({quoted(name + '=')}, {metrics.label(name)})"
        for name in sorted(label_names)
    )
    return f"concat_ws({', '.join([quoted(','), *pairs])})"
