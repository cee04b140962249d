"""Readers of the stored input tables, each with a declared schema."""
