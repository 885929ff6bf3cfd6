"""Default job configuration, used when no custom config file is provided."""

from __future__ import annotations

import json
from importlib.resources import files
from typing import Any

from pyspark.sql import SparkSession

from eventweir.sources.files import read_document


def load_config(spark: SparkSession, path: str | None, default_filename: str) -> Any:
    """Load the config at `path`, or the bundled `default_filename` if no path is given."""
    if path:
        return read_document(spark, path)
    return json.loads(
        files(__name__).joinpath(default_filename).read_text(encoding="utf-8")
    )
