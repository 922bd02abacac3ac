"""Publish, backfill, correct and audit the clean option zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotewright.jobs import report
from quotewright.operators import corporate_actions
from quotewright.operators.quotes import IS_LATE
from quotewright.operators.sessions import Selection
from quotewright.plans.market import MarketData
from quotewright.sources.schemas import QUOTE_KEY, QUOTE_VALUE_COLUMNS, SNAPSHOT_KEY


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the number of quotes that violate each cleaning rule, per expected snapshot.

    Every underlying is expected on every session in the quotes' date range, so a missed pull is reported as
    ``empty_raw``. A quote can violate several rules, so the rule counts do not sum to the number of dropped rows.
    """
    market = MarketData(spark, data_dir)
    report.cleaning_summary(market.delivered_quotes, market.calendar, market.lake)
    return market.lake.cleaning_summary.read()


def split_adjust_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust clean quotes to the current share basis so that chains are comparable across splits.

    One row per clean quote. Strikes and prices are divided by later split ratios; volume and open interest are
    multiplied by them.
    """
    market = MarketData(spark, data_dir)
    return corporate_actions.split_adjust_options(
        market.quotes, market.census.snapshots, market.table("stock_splits")
    )
