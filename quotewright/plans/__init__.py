"""Predefined queries over a directory of input tables.

Each topic has a ``queries`` module whose functions take ``(spark, data_dir)`` and return a DataFrame.
Queries that can be expressed in SQL have a DuckDB reference query of the same name next to the module, and the
tests check that both produce the same results.
"""
