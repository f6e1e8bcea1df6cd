"""Operators for preparing training text: deduplication, filters, token work and search."""
