"""Batch jobs that publish to a lake. Every job is idempotent and safe to rerun after an interruption."""
