"""Readers and writers: Parquet tables, CSV exports, text files and series folders."""
