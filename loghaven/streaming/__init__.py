"""Structured Streaming jobs over raw log lines."""
