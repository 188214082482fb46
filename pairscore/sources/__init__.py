"""Readers and writers: Parquet tables, typed pair tables and CSV sheets."""
