"""Queries that clean option snapshots."""
