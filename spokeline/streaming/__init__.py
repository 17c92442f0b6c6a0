"""Structured Streaming jobs: refine, report, dedupe, latest, feed landing and event-time counts.

Each job keeps a checkpoint so a restarted query resumes without loss or
repeats. Aggregates are written as an append-only changelog from
``foreachBatch`` (one folder per micro-batch, rewritten whole when a batch is
replayed) and folded on read, so every sink write is idempotent.
"""
