"""Run each streaming job until all available files are processed, then read its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewright.plans.market import MarketData
from quotewright.sources.schemas import QUOTE_KEY, QUOTE_VALUE_COLUMNS
from quotewright.streaming import bars, checks, parity, quotes, zones


def stream_ingest_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw option zone, with the source response ID of each row.

    The final rows match ``ingest_options`` regardless of the order in which responses arrive: a newer pull
    overwrites its snapshot, and an older or empty one is ignored.
    """
    market = MarketData(spark, data_dir)
    zones.start_option_ingestion(
        market.stream("vendor_chains"), market.calendar, market.lake
    ).awaitTermination()
    return market.lake.raw_options.read().selectExpr(
        *QUOTE_KEY, *QUOTE_VALUE_COLUMNS, "response_id"
    )


def stream_clean_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean option zone, with the ``ingest_seq`` of the raw row retained for each contract.

    The final rows match ``clean_options``. However late a quote arrives, it replaces the stored one only if batch
    deduplication would have selected it.
    """
    market = MarketData(spark, data_dir)
    zones.start_option_cleaning(
        market.stream("raw_options"), market.lake, market.bars
    ).awaitTermination()
    return market.lake.clean_options.read().selectExpr(
        *QUOTE_KEY, *QUOTE_VALUE_COLUMNS, "moneyness", "ingest_seq"
    )


def stream_quote_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bad, crossed, usable and late quotes per underlying and arrival hour.

    ``alert`` is set for any hour in which fewer than half of the rows are usable, so the chain can be pulled again
    in time.
    """
    market = MarketData(spark, data_dir)
    quotes.start_quote_quality(
        market.stream("raw_options"), market.lake
    ).awaitTermination()
    return market.lake.quote_quality.read().drop("batch_id")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable quote for each contract.

    One row per call or put, including expired contracts. The stored quote is never overwritten by a late quote for
    an earlier date or by a newer unusable one.
    """
    market = MarketData(spark, data_dir)
    quotes.start_latest_quotes(
        market.stream("raw_options"), market.lake
    ).awaitTermination()
    return market.lake.latest_quotes.read()


def stream_parity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls and puts that arrived within ten minutes of each other and violate put-call parity.

    One row per pair of near-the-money raw quotes. Duplicates are kept so a feed error can be traced to its rows.
    """
    market = MarketData(spark, data_dir)
    parity.start_parity_alerts(
        market.stream("raw_options"), market.lake, market.bars
    ).awaitTermination()
    return market.lake.parity_alerts.read().drop("batch_id")


def stream_snapshot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's counts, spot and parity flags, updated from separate quote and bar streams.

    Either input may arrive first. The spot is the last close received for that date, and symbols are not rejected
    for gaps.
    """
    market = MarketData(spark, data_dir)
    streams = market.stream("raw_options"), market.stream("raw_bars")
    checks.start_snapshot_checks(
        *streams, market.calendar, market.lake
    ).awaitTermination()
    return market.lake.snapshot_checks.read().drop("batch_id")


def stream_return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price moves beyond 20% that remain after applying all late and corrected bars.

    The last bar received for each symbol and date is used. An alert is retracted when a correction or a backfilled
    bar invalidates it.
    """
    market = MarketData(spark, data_dir)
    bars.start_return_alerts(
        market.stream("raw_bars"), market.calendar, market.lake
    ).awaitTermination()
    return market.lake.return_alerts.read()


def stream_ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current EWMA volatility of each symbol with at least one return.

    One row per symbol, as of its latest bar. Late and corrected bars are applied in date order, and symbols are not
    rejected for gaps.
    """
    market = MarketData(spark, data_dir)
    bars.start_ewma_volatility(
        market.stream("raw_bars"), market.calendar, market.lake
    ).awaitTermination()
    state_df = market.lake.ewma_volatility.read().filter("n_returns > 0")
    return state_df.selectExpr("symbol", "n_returns", "date AS last_date", "ewma_vol")
