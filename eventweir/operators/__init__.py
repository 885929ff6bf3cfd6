"""DataFrame-to-DataFrame transformations.

`relational`, `skew`, `scans`, `percentiles` and `chains` are general building blocks that stay
parallel under heavy key skew. The other modules apply them to events,
topics, gateway logs, metrics, traces and load runs.
"""
