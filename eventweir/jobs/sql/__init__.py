"""DuckDB reference queries that define each job's expected output, over views named after the input tables.

Each file is named after its job, or after a subquery that other files include as `{{name}}`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named query and recursively expand its includes."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"({load_sql(match[1])})", template)
