"""Readers and writers for Parquet datasets, delimited text and restart-safe stored tables."""
