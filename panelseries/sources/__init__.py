"""Readers and writers: Parquet tables, document collections and JSON exports."""
