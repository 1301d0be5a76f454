"""Structured Streaming jobs that keep the event store and its summaries current as feed rows arrive."""
