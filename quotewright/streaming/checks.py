"""Streaming data quality metrics for each snapshot, computed from quotes and closes that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import columns, aliased_columns
from quotewright.operators.census import snapshot_sizes
from quotewright.operators.parity import IS_COMPARED, strike_residuals
from quotewright.operators.quotes import (
    attach_spot,
    candidate_quotes,
    dedupe_max_open_interest,
)
from quotewright.runtime import broadcast_if_small, checkpoint, run_concurrently
from quotewright.sources.lake import Lake
from quotewright.sources.schemas import BAR_KEY, SNAPSHOT_KEY
from quotewright.streaming.bars import extract_batch_prices, upsert_prices
from quotewright.streaming.runner import Source, start_merge_query


def _upsert_deduplicated_quotes(
    quotes: DataFrame, snapshot_keys_df: DataFrame, lake: Lake
) -> None:
    table = lake.checked_quotes
    candidates_df = (
        candidate_quotes(quotes)
        .selectExpr(*table.schema)
        .union(table.read_for_update(snapshot_keys_df))
    )
    table.replace(dedupe_max_open_interest(candidates_df), snapshot_keys_df)


def merge_snapshot_checks(
    quotes: DataFrame,
    bars: DataFrame,
    batch_id: int,
    calendar: TradingCalendar,
    lake: Lake,
) -> None:
    """Merge a batch of raw quotes and bars, and recompute the metrics of every snapshot affected by either.

    The quote and close upserts are idempotent. Incrementing the raw row count is not, so each snapshot stores the
    last batch ID it counted to avoid double counting on replay.
    """
    counts_df = checkpoint(snapshot_sizes(quotes))
    closes_df = checkpoint(extract_batch_prices(bars, "close", calendar))
    quoted_keys_df = counts_df.selectExpr(*SNAPSHOT_KEY)
    run_concurrently(
        lake.spark,
        lambda: _upsert_deduplicated_quotes(quotes, quoted_keys_df, lake),
        lambda: upsert_prices(closes_df, lake.checked_closes),
    )

    existing_df = lake.snapshot_checks.read_for_update(
        quoted_keys_df.union(closes_df.selectExpr(*BAR_KEY))
    )
    raw_rows_expr = f"coalesce(raw_rows, 0) + if(n_rows IS NULL OR batch_id <=> {batch_id}, 0, n_rows) AS raw_rows"
    affected_df = checkpoint(
        existing_df.join(counts_df, SNAPSHOT_KEY, "full").selectExpr(
            *SNAPSHOT_KEY, raw_rows_expr
        )
    )
    snapshot_keys_df = affected_df.selectExpr(*SNAPSHOT_KEY)
    spots_df = lake.checked_closes.read_matching(
        snapshot_keys_df.toDF(*BAR_KEY)
    ).withColumnRenamed("price", "close")
    spots_df = broadcast_if_small(checkpoint(spots_df))
    metric_aggs = aliased_columns(
        total_rows="sum(n_quotes)",
        mean_moneyness="sum(n_quotes * (strike / spot)) / sum(n_quotes)",
        n_pairs=f"count_if({IS_COMPARED})",
        n_flags="count_if(flagged)",
    )
    metrics_df = (
        strike_residuals(lake.checked_quotes.read_matching(snapshot_keys_df), spots_df)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*metric_aggs)
    )
    checks_df = (
        attach_spot(affected_df, spots_df)
        .join(metrics_df, SNAPSHOT_KEY, "left")
        .fillna(0, ["total_rows", "n_pairs", "n_flags"])
    )
    lake.snapshot_checks.replace(
        checks_df.withColumns(columns(batch_id=f"{batch_id}L")), snapshot_keys_df
    )


def start_snapshot_checks(
    quotes: Source,
    bars: Source,
    calendar: TradingCalendar,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains ``lake.snapshot_checks``.

    Late quotes and late or corrected closes update the row of the affected snapshot.
    """

    def merge_batch(quotes_df: DataFrame, bars_df: DataFrame, batch_id: int) -> None:
        merge_snapshot_checks(quotes_df, bars_df, batch_id, calendar, lake)

    return start_merge_query(
        [quotes, bars], lake, "snapshot_checks", merge_batch, every
    )
