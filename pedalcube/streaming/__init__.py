"""Structured Streaming versions of ingestion and running counts.

Sources are folders that receive new Parquet files; every query keeps its
progress in a checkpoint, so a stopped query resumes where it left off
without losing or repeating input.
"""
