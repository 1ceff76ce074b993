"""Readers and writers: Parquet tables, CSV scans and sinks, broker records."""
