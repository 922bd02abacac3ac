"""Parse and cast raw vendor values. Unparseable values become null instead of raising."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

_DECIMAL_PATTERN = r"r'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z'"
_INTEGER_PATTERN = r"r'^\s*[+-]?\d+\s*\z'"
_ISO_DATE_PATTERN = r"r'^(?!0000)\d{4}-\d{2}-\d{2}\z'"
_TRIM_PATTERN = r"r'^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z'"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal number with an optional exponent. Unlike a cast, this rejects ``1d`` and ``0x1p3``."""
    return f"if({text} RLIKE {_DECIMAL_PATTERN}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def to_bigint_or_null(number: str) -> str:
    """Cast a number to BIGINT, or to null if it has a fractional part."""
    return f"if({number} % 1 = 0, try_cast({number} AS BIGINT), NULL)"


def parse_count(text: str) -> str:
    """Parse an integer in any decimal notation, such as ``12``, ``12.0`` or ``2.4e5``."""
    return f"""CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS BIGINT)
                    WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN {to_bigint_or_null(f"try_cast({text} AS DOUBLE)")} END"""


def parse_iso_date(text: str) -> str:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return f"if({text} RLIKE {_ISO_DATE_PATTERN}, try_cast({text} AS DATE), NULL)"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return f"regexp_replace({text}, {_TRIM_PATTERN}, '')"


def clip_at_zero(number: str) -> str:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return f"if({number} < 0, 0D, {number})"


def mean_ignore_nulls(a: str, b: str) -> str:
    """Average two numbers, ignoring nulls."""
    return f"coalesce(({a} + {b}) / 2, {a}, {b})"


def coerce(name: str, source_type: str | None, target_type: str) -> str:
    """Cast column ``name`` to ``target_type``. A ``source_type`` of None marks a missing column, which becomes null."""
    column = f"`{name}`"
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if target_type == "DOUBLE":
        return (
            parse_number(column)
            if source_type == "string"
            else finite_or_null(f"CAST({column} AS DOUBLE)")
        )
    if source_type == target_type.lower():
        return column
    if target_type == "BIGINT":
        return (
            parse_count(column)
            if source_type == "string"
            else to_bigint_or_null(column)
        )
    return f"try_cast({column} AS {target_type})"


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], keep: Iterable[str] = ()
) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with nulls and dropping extra columns not in ``keep``."""
    source_types = dict(df.dtypes)
    cast_exprs = (
        f"{coerce(name, source_types.get(name), dtype)} AS `{name}`"
        for name, dtype in schema.items()
    )
    return df.selectExpr(*cast_exprs, *keep)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} lack the columns: {', '.join(missing)}")
