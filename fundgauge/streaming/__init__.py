"""Streaming jobs that incrementally update the store's tables.

Arbitrarily late data is accepted, so there are no watermarks. Job state lives in the store's
partitioned tables, and a micro-batch rewrites only the partitions it affects. Every micro-batch
is idempotent, so it can be replayed after a failure at any point.
"""
