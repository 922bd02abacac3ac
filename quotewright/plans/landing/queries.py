"""Ingest and audit landed vendor data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.expressions import literal
from quotewright.jobs import ingest
from quotewright.jobs.daily import DailyRun
from quotewright.operators import vendor_bars, vendor_chains
from quotewright.plans.market import MarketData
from quotewright.sources.schemas import (
    BAR_VALUE_COLUMNS,
    QUOTE_KEY,
    QUOTE_VALUE_COLUMNS,
)


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's current pull to the raw bar zone and return the zone's contents.

    The current pull is the latest one with the required columns. Each line dated within a year of the pull becomes
    a row, keyed by symbol and line number. Unparseable values become null; duplicate dates and non-trading days are
    retained for validation during cleaning.
    """
    market = MarketData(spark, data_dir)
    ingest.ingest_bars(market.table("vendor_bars"), market.calendar, market.lake)
    return market.lake.raw_bars.read().selectExpr(
        "symbol", "int(ingest_seq) AS line", "date", *BAR_VALUE_COLUMNS
    )


def ingest_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each session's latest chain pull to the raw option zone and return the zone's contents.

    Rows are deduplicated by snapshot and contract, keeping the first occurrence. Unparseable responses are recorded
    and skipped. Invalid quotes are retained so that the raw zone reflects the source data.
    """
    market = MarketData(spark, data_dir)
    ingest.ingest_options(market.table("vendor_chains"), market.calendar, market.lake)
    return market.lake.raw_options.read().selectExpr(*QUOTE_KEY, *QUOTE_VALUE_COLUMNS)


def upsert_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar history from earlier pulls, upsert the latest day's pulls, and return the result.

    A pull covers only one year, so longer histories require merging pulls. One row per symbol and date, from the
    latest pull containing that date; ``revised`` flags closes that the vendor changed between pulls.
    """
    market = MarketData(spark, data_dir)
    pulls = market.table("vendor_bars")
    latest_pull_date = pulls.selectExpr("date(max(pulled_at))").first()[0]
    for comparison in ("<", "=") if latest_pull_date else ():
        batch_df = pulls.filter(
            f"date(pulled_at) {comparison} {literal(latest_pull_date)}"
        )
        ingest.merge_bar_pulls(batch_df, market.calendar, market.lake)
    return ingest.read_bar_history(market.lake)


def vendor_to_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end on the landed data and return a per-snapshot summary.

    One row per pulled underlying and session, including unsuccessful pulls, with contract counts before and after
    cleaning, the spot price and parity flags. Use this table to review a nightly run.
    """
    market = MarketData(spark, data_dir)
    vendor_tables = market.table("vendor_bars"), market.table("vendor_chains")
    return DailyRun(
        *vendor_tables, market.calendar, market.lake, datetime.now(UTC)
    ).run()


def vendor_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each bar pull for the required columns and count its usable lines.

    One row per distinct pull, to help diagnose missing or stale raw bars. ``is_current`` flags the pull selected
    for ingestion.
    """
    market = MarketData(spark, data_dir)
    return vendor_bars.audit_pulls(
        vendor_bars.normalize_bar_columns(market.table("vendor_bars")), market.calendar
    )


def vendor_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each side of each chain response can be parsed and which field names it uses.

    Two rows per distinct response, one for calls and one for puts. Surfaces schema drift or an increase in error
    responses before either shows up as missing data downstream.
    """
    return vendor_chains.audit_responses(
        MarketData(spark, data_dir).table("vendor_chains")
    )
