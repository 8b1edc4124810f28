"""Readers and writers: parquet tables, CSV extracts, named datasets and JDBC."""
