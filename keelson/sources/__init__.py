"""Readers and writers for landed tables."""

from keelson.sources.tables import read_table

__all__ = ["read_table"]
