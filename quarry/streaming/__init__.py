"""Structured Streaming jobs.

Every job reads a file source with a checkpoint, so a restart resumes after the last
committed micro-batch. Outputs are written so that replaying a batch is harmless:
per-batch folders are overwritten by their batch id, keyed tables are merged with a
newest-wins rule, and running totals come from Spark's state store.
"""
