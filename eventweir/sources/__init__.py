"""Data sources and sinks: input tables, output tables, scratch storage and connectors."""
