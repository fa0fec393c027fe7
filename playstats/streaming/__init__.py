"""Structured Streaming forms of the ingest and load jobs.

Landed feed responses arrive as Parquet files in a landing folder. Each job
reads them with a file stream and applies an idempotent ``foreachBatch``
merge, so a micro-batch replayed after a failure, files arriving in any
order, and any batch size all lead to the same tables. Progress is kept in
the checkpoint folder; ``trigger(availableNow=True)`` runs the stream as an
incremental batch job (the hourly cadence of the feed).
"""
