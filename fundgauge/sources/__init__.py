"""Readers that turn Parquet tables, feed responses and CSV exports into typed DataFrames."""
