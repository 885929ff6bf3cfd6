"""Structured Streaming jobs.

Each job takes a streaming DataFrame and its output locations, and returns a `DataStreamWriter`.
Start it with any trigger, or with `runner.run_available_now` or `runner.run_until_stopped`.
A job resumes from its `state` directory without data loss or duplicates.

Per-id, per-series and per-trace state lives in Spark's state store, and time series results are merged
by daily partition. The cost of a micro-batch therefore depends on its size, not on the stream's age.
"""
