"""Streaming queries that process all landed files and return the resulting sink table."""
