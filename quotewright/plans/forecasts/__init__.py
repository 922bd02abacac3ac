"""Queries that fit and score models."""
