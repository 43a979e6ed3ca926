"""Readers and writers: Parquet tables, dimensions and message topics."""
