"""Structured Streaming jobs that keep the lake tables up to date.

Market data can be corrected days later, so no watermark can safely drop late rows. These jobs
therefore keep their state in lake tables instead of the state store, read only the partitions
affected by each micro-batch, and use idempotent merges so that batches can be safely replayed.
"""
