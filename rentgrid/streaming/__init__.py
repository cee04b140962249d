"""Structured Streaming jobs over arriving page snapshots."""
