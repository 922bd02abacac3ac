"""Incrementally update the raw and clean option zones using the same merge logic as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.calendar import TradingCalendar
from quotewright.jobs.clean import fill_moneyness, merge_quotes
from quotewright.jobs.ingest import ingest_options
from quotewright.sources.lake import Lake
from quotewright.streaming.runner import Source, resolve_bars, start_merge_query


def start_option_ingestion(
    responses: Source, calendar: TradingCalendar, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge chain responses into the raw zone. A newer pull replaces the stored snapshot; an older one is ignored."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        ingest_options(batch, calendar, lake, merge=True)

    return start_merge_query([responses], lake, "ingest_options", process_batch, every)


def start_option_cleaning(
    quotes: Source, lake: Lake, bars: DataFrame | None = None, every: str | None = None
) -> StreamingQuery:
    """Deduplicate raw quotes and upsert them into the clean zone, regardless of how late they arrive.

    Spot prices come from ``bars``, or from the lake by default. For quotes that arrive before their closing price,
    moneyness is backfilled in the first batch after it is available, or when the stream is next started.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        current_bars = resolve_bars(bars, lake)
        if bars is None:
            fill_moneyness(current_bars, lake)
        merge_quotes(batch, current_bars, lake)

    fill_moneyness(resolve_bars(bars, lake), lake)
    return start_merge_query([quotes], lake, "clean_options", process_batch, every)
