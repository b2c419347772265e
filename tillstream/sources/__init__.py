"""Data sources and sinks: input tables, topics, batch outputs and keyed tables."""
