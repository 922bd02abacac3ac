"""Queries on trading books and strategies."""
