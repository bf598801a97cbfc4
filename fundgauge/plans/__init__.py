"""Batch jobs: each composes operators, validates the result and writes it to a store."""
