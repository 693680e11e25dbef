"""Structured Streaming versions of the ingest, summary and extract jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch idempotently, so a replayed batch after a failure changes
nothing and a restarted stream neither skips nor repeats input.
"""
