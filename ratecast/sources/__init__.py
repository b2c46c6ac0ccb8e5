"""Readers and writers: Parquet datasets, delivered files, stored tables and CSV output."""
