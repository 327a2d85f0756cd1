"""Structured Streaming jobs over landed snapshots and position reports."""
