"""Run the DuckDB reference queries and compare results regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from quotewright.plans.catalog import duckdb_sql
from quotewright.sources.schemas import INPUT_TABLES


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the DuckDB reference query ``name`` and return the result."""
    return run_duckdb(duckdb_sql(name), data_dir)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match. Floats are compared with absolute and relative ``tolerance``."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if name in float_columns:
            matches = np.isclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= np.asarray(actual[name].is_null()) == np.asarray(
                expected[name].is_null()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ],
                dtype=bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not mismatch_indices.size, (
            f"{name} differs in {mismatch_indices.size} rows, first {actual.take(mismatch_indices[:1]).to_pylist()} "
            f"instead of {expected.take(mismatch_indices[:1]).to_pylist()}"
        )
