"""Readers: Parquet tables, CSV files with several null tokens, binary document files."""

from quarry.sources.tables import read_table

__all__ = ["read_table"]
