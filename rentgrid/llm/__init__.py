"""Preparation of training text: fingerprints, deduplication, filters, mixing, encoding and search."""
