"""SQL expressions for arrays of spans: structs with a zero-based `start` and an exclusive `end`."""

from __future__ import annotations

from eventweir.functions.literals import let


def running(numbers: str, combine: str = "{} + {}") -> str:
    """Build SQL for an array's cumulative sum, or its prefix scan under another associative `combine`.

    A fold that appends to an array would be O(n^2). Doubling the stride at each step is O(n log n).
    """
    combined = combine.format("_total", "_totals[_at - shiftleft(1, _step)]")
    scan_step = f"transform(_totals, (_total, _at) -> IF(_at < shiftleft(1, _step), _total, {combined}))"
    steps = "sequence(0, int(log2(greatest(size(_numbers), 1))))"
    return let(
        "_numbers",
        numbers,
        f"aggregate({steps}, _numbers, (_totals, _step) -> {scan_step})",
    )


def merge_overlapping_spans(spans: str) -> str:
    """Build SQL that sorts the spans and merges those that overlap."""
    group_starts = """filter(transform(_sorted, (_span, _at) -> _at),
        _at -> _at = 0 OR _sorted[_at].start >= get(_reach, _at - 1))"""
    merged = """transform(_opens, (_at, _nth) -> named_struct(
        'start', _sorted[_at].start, 'end', _reach[coalesce(get(_opens, _nth + 1), size(_sorted)) - 1]))"""
    running_max_end = running("_sorted.end", "greatest({}, {})")
    return let(
        "_sorted",
        f"sort_array({spans})",
        let("_reach", running_max_end, let("_opens", group_starts, merged)),
    )
