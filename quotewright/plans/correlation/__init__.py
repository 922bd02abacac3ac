"""Correlation queries."""
