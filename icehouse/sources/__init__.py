"""Readers and writers of the plant's tables."""

from icehouse.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables"]
