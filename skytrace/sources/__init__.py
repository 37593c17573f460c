"""Readers and writers: parquet tables, the raw feed, the flight topic and the feature store."""
