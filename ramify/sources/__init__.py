"""Readers and writers: parquet tables, export text and numbered output snapshots."""
