"""Queries on landed vendor data."""
