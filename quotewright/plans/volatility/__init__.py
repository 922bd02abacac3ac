"""Queries on realised volatility."""
