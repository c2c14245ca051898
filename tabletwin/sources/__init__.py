"""Readers and writers for CSV folders, Parquet tables, staging areas and small JSON files."""
