"""Queries that validate, clean and adjust daily bars."""
