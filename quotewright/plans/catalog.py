"""Discover the built-in queries and the DuckDB reference SQL they are tested against."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module_info.ispkg
    )
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL file."""
    return any(_PLANS_DIR.glob(f"*/{name}.sql"))


def duckdb_sql(name: str) -> str:
    """Build the DuckDB query for ``<name>.sql``, recursively including its ``-- uses:`` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = next(_PLANS_DIR.glob(f"*/{cte_name}.sql")).read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
