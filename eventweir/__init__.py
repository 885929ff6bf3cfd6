"""Event ingestion, counting, storage and monitoring as Spark jobs."""

__version__ = "0.1.0"
