"""Join helpers that Spark does not provide natively. All of them avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from quotewright.functions.expressions import CUMULATIVE_FRAME, over

Direction = Literal["backward", "forward"]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    on: str = "date",
    direction: Direction = "backward",
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key, filling with nulls if there is no match.

    A backward join matches the latest row at or before ``on``, and a forward join the earliest at or after it;
    ``strict`` excludes exact matches. Both sides are unioned and sorted once per key, so reduce them to about
    one row per key and day first: the number of days then bounds the size of each window partition.
    """
    value_cols = ", ".join(name for name in right.columns if name not in (*keys, on))
    candidates_df = right.selectExpr(*keys, on, f"struct({value_cols}) AS _offer")
    order = f"{on} {'ASC' if direction == 'backward' else 'DESC'}, _offer IS NULL {'DESC' if strict else 'ASC'}"
    return (
        left.unionByName(candidates_df, allowMissingColumns=True)
        .selectExpr(
            "*", f"last(_offer, true) {over(keys, order, CUMULATIVE_FRAME)} AS _nearest"
        )
        .filter("_offer IS NULL")
        .selectExpr(*left.columns, "_nearest.*")
    )


def join_daily_series(
    facts_df: DataFrame, series_df: DataFrame, direction: Direction = "backward"
) -> DataFrame:
    """As-of join the facts on ``date`` to a market-wide series with at most one row per day.

    The series is exploded to one row per calendar day, so the facts need only an equi-join and are never
    sorted. Fact dates are clamped to the last series date (backward) or the first (forward). The only
    unpartitioned window runs over the series, whose size is bounded by the number of days.
    """
    value_cols = [name for name in series_df.columns if name != "date"]
    if direction == "backward":
        fill_until = "date_sub(lead(date) OVER (ORDER BY date), 1)"
        boundary_date = "max(date)"
        clamp = least
    else:
        fill_until = "date_add(lag(date) OVER (ORDER BY date), 1)"
        boundary_date = "min(date)"
        clamp = greatest
    intervals_df = series_df.selectExpr("*", f"coalesce({fill_until}, date) AS _reach")
    daily_df = intervals_df.selectExpr(
        "explode(sequence(date, _reach)) AS _day", *value_cols
    )
    keyed_df = facts_df.withColumn(
        "_day", clamp("date", series_df.selectExpr(boundary_date).scalar())
    )
    return keyed_df.join(daily_df, "_day", "left").drop("_day")
