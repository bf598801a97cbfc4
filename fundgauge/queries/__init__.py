"""Predefined queries: each takes a session and a folder of input tables, and returns a DataFrame.

Queries that write use a temporary store under ``spark.checkpoint.dir`` and never modify their
input. Where a query has a plain SQL equivalent, it is stored alongside as ``<name>.sql``.
"""
