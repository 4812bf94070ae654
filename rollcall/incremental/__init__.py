"""Persisted tables that are updated incrementally.

Each exposes ``read()`` and a ``foreachBatch``-compatible ``apply(df, batch_id)``. Batches commit
atomically and previously applied batches are skipped, so a job can be safely stopped and rerun.
"""
