"""Declarative user configuration: event types, rule chains, counting topologies and dashboards."""
