"""Structured Streaming jobs over the listening app's event log."""
