"""Column functions and small per-batch helpers."""
