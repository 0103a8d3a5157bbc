"""Structured Streaming jobs.

Each job takes a namespace and a stream, processes all rows that are new since its last run, and
returns. Checkpoints are stored in the namespace alongside the corresponding tables.
"""
