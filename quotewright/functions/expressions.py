"""Helpers for building columns from Spark SQL strings.

Formulas are more readable as SQL than as chains of ``Column`` operators, and a whole expression reaches the
JVM in one call instead of one call per operator.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def aliased_columns(**sql: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in sql.items()]


def columns(**sql: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in sql.items()}


def over(keys: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause for a window partitioned by ``keys``."""
    order_clause = f"ORDER BY {order}" if order else ""
    return f"OVER (PARTITION BY {', '.join(keys)} {order_clause} {frame})"


def literal(value: float | date | datetime) -> str:
    """Format a typed SQL literal. Numbers become doubles, because Spark parses a bare ``0.1`` as a decimal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"({float(value)!r}D)"
