"""Readers and writers: parquet tables with declared schemas, CSV, raw text
records and image tables."""
