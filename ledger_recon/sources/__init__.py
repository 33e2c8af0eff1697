"""Readers and writers: Parquet tables, display-header CSV files and JDBC."""
