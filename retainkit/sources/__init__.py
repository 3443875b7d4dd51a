"""Readers and writers: parquet tables, CSV, landed invoice files, JSON documents."""
