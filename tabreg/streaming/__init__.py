"""Structured Streaming jobs: exactly-once ingestion and running aggregates.

Every job reads a file source, keeps its progress in a checkpoint folder and
writes idempotently, so it can be stopped and restarted at any point without
losing or repeating rows. ``trigger(availableNow=True)`` consumes whatever has
arrived and stops; a long-running deployment would use a processing-time trigger
instead with the same code.
"""
