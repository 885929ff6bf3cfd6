"""End-to-end jobs: each reads its input tables, applies operators and returns a DataFrame.

A job is called as `job(spark, data, ...)`, where `data` is a directory of tables or a mapping from
table names to paths. Jobs that write tables also take an `output` directory, which defaults to a
new directory under `spark.checkpoint.dir`. The `sql` package defines a DuckDB reference query for
each job, which the tests use to verify its result.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in this package whose first parameters are `spark` and `data`, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }
