"""Readers and writers: source files, Parquet tables and CSV exports."""
