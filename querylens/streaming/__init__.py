"""Structured Streaming versions of the counting and landing jobs.

Deliveries land as Parquet files; each job reads them a few files per
micro-batch, keeps its progress in a checkpoint folder and can be stopped
and started again without losing or doubling a line.
"""
