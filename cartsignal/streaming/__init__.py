"""Structured Streaming jobs over the event log (running counts, sessions, hourly orders)."""
