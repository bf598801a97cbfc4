"""Parquet tables with atomic writes, on any file system that Spark supports."""
