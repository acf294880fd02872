"""Readers and writers: Parquet tables, delimited text, nested-bag text."""

from rateweave.sources.tables import read_table

__all__ = ["read_table"]
