"""Streaming statistics for the bar feed, using the latest ingested record for each symbol and date.

A symbol whose new bars are all later than its last known bar is updated incrementally from that bar. Only symbols
with late or corrected bars are recomputed from their stored history, and only their symbol buckets are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import aliased_columns, over
from quotewright.functions.statistics import (
    annualized_volatility,
    with_exponential_mean,
)
from quotewright.functions.values import finite_or_null
from quotewright.operators.continuity import with_return_flags
from quotewright.operators.volatility import EWMA_DECAY
from quotewright.runtime import broadcast_if_small, cached
from quotewright.sources.lake import Lake
from quotewright.sources.schemas import BAR_KEY, SYMBOL_KEY
from quotewright.sources.tables import PartitionedTable
from quotewright.streaming.runner import Source, start_merge_query


def _latest_prices(prices_df: DataFrame) -> DataFrame:
    return prices_df.groupBy(*BAR_KEY).agg(
        *aliased_columns(
            price="max_by(price, ingest_seq)", ingest_seq="max(ingest_seq)"
        )
    )


def extract_batch_prices(
    batch_df: DataFrame, price_column: str, calendar: TradingCalendar
) -> DataFrame:
    """Return the batch's latest positive ``price_column`` value for each symbol and trading session."""
    valid_df = batch_df.filter(
        f"{calendar.is_session()} AND {finite_or_null(price_column)} > 0"
    )
    return _latest_prices(
        valid_df.selectExpr(*BAR_KEY, f"{price_column} AS price", "ingest_seq")
    )


def upsert_prices(updates_df: DataFrame, price_table: PartitionedTable) -> None:
    """Upsert ``updates_df``, keeping the price with the highest ``ingest_seq`` for each symbol and date."""
    keys_df = updates_df.selectExpr(*BAR_KEY)
    price_table.replace(
        _latest_prices(updates_df.unionByName(price_table.read_for_update(keys_df))),
        keys_df,
    )


def _upsert_and_get_recompute_prices(
    updates_df: DataFrame, price_table: PartitionedTable, state_table: PartitionedTable
) -> DataFrame:
    """Upsert ``updates_df`` and return the price series needed to recompute each affected symbol.

    Each series is either the symbol's full history, or its ``state_table`` row followed by its new prices. The caller
    updates ``state_table`` last, so a replayed batch is also recomputed in one of these two ways.
    """
    upsert_prices(updates_df, price_table)
    start_dates_df = updates_df.groupBy("symbol").agg(
        *aliased_columns(start="min(date)")
    )
    state_df = state_table.read_for_update(start_dates_df.selectExpr("symbol")).join(
        start_dates_df, "symbol"
    )
    revised_symbols_df = state_df.filter("start <= date").selectExpr("symbol")
    prices_df = updates_df
    if n_revised := revised_symbols_df.count():
        revised_symbols_df = broadcast_if_small(revised_symbols_df, n_revised)
        history_df = price_table.read_partitions_of(revised_symbols_df, levels=1).join(
            revised_symbols_df, "symbol", "left_semi"
        )
        prices_df = updates_df.join(
            revised_symbols_df, "symbol", "left_anti"
        ).unionByName(history_df)
    return prices_df.unionByName(
        state_df.filter("start > date").drop("start"), allowMissingColumns=True
    )


def merge_return_alerts(
    batch_df: DataFrame, calendar: TradingCalendar, lake: Lake
) -> None:
    """Upsert the extreme-return alerts triggered by a batch and delete those that no longer apply."""
    with cached(extract_batch_prices(batch_df, "close", calendar)) as updates_df:
        prices_df = _upsert_and_get_recompute_prices(
            updates_df, lake.standing_closes, lake.latest_closes
        )
        with cached(
            with_return_flags(prices_df.selectExpr(*BAR_KEY, "price AS close"))
        ) as returns_df:
            evaluated_keys_df = returns_df.filter("prev_date IS NOT NULL").selectExpr(
                *BAR_KEY
            )
            lake.return_alerts.replace(
                returns_df.filter("is_extreme"), evaluated_keys_df
            )
            latest_closes_df = returns_df.groupBy("symbol").agg(
                *aliased_columns(date="max(date)", price="max_by(close, date)")
            )
            lake.latest_closes.upsert(latest_closes_df, SYMBOL_KEY)


def merge_ewma_volatility(
    batch_df: DataFrame, calendar: TradingCalendar, lake: Lake
) -> None:
    """Incrementally update or recompute the exponentially weighted variance of each symbol in a batch."""
    state_aggs = aliased_columns(
        date="max(date)",
        price="max_by(price, date)",
        n_returns="coalesce(max(n_returns), 0) + count(*) - 1",
        variance="max_by(weighted, date)",
    )
    with cached(extract_batch_prices(batch_df, "adj_close", calendar)) as updates_df:
        # Incremental updates are seeded with the stored variance. The first price in a history has no return.
        squared_returns_df = (
            _upsert_and_get_recompute_prices(
                updates_df, lake.standing_adj_closes, lake.ewma_volatility
            )
            .selectExpr(
                "*",
                f"coalesce(variance, pow(ln(price / lag(price) {over(SYMBOL_KEY, 'date')}), 2)) AS square",
            )
            .selectExpr("*", "square IS NOT NULL AS has_return")
        )
        ewma_df = with_exponential_mean(
            squared_returns_df,
            ["symbol", "has_return"],
            "square",
            EWMA_DECAY,
            "weighted",
        )
        state_df = (
            ewma_df.groupBy("symbol")
            .agg(*state_aggs)
            .selectExpr("*", f"{annualized_volatility('variance')} AS ewma_vol")
        )
        lake.ewma_volatility.upsert(state_df, SYMBOL_KEY)


def start_return_alerts(
    bars: Source, calendar: TradingCalendar, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``lake.return_alerts``: close-to-close moves over 20%, after corrections."""
    return start_merge_query(
        [bars],
        lake,
        "return_alerts",
        lambda batch_df, _: merge_return_alerts(batch_df, calendar, lake),
        every,
    )


def start_ewma_volatility(
    bars: Source, calendar: TradingCalendar, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``lake.ewma_volatility``: each symbol's latest adjusted close and volatility."""
    return start_merge_query(
        [bars],
        lake,
        "ewma_volatility",
        lambda batch_df, _: merge_ewma_volatility(batch_df, calendar, lake),
        every,
    )
