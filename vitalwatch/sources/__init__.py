"""Readers and writers: Parquet tables, delivered CSV feeds, spreadsheet exports."""
