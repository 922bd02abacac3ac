"""Queries for the data-quality report and its individual checks."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotewright.jobs import report
from quotewright.operators import (
    anomalies,
    bars,
    chain_profile,
    continuity,
    liquidity,
    parity,
)
from quotewright.plans.market import MarketData
from quotewright.runtime import checkpoint, run_concurrently
from quotewright.sources.schemas import SNAPSHOT_KEY


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's raw bar dates and count the missing sessions.

    One row per date that is more than one day after the previous date. Weekends and holidays are not sessions, so
    only rows with ``missing_sessions`` above 0 indicate missing data.
    """
    market = MarketData(spark, data_dir)
    return continuity.date_gaps(market.raw_bars, market.calendar)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns per session, forward-filling missing closes.

    One row per aligned session after a symbol's first non-null close. Closes are unadjusted, so splits appear as
    jumps; use ``adjusted_log_returns`` to measure risk.
    """
    market = MarketData(spark, data_dir)
    return continuity.daily_returns(
        bars.align_to_calendar(market.raw_bars, market.calendar)
    )


def extreme_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily moves larger than 20% and flag those explained by a split.

    One row per matching clean bar. Moves without a split are either real news or bad prices and should be reviewed.
    """
    market = MarketData(spark, data_dir)
    return continuity.extreme_returns(market.bars, market.table("stock_splits"))


def spot_continuity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's date gaps and extreme returns, with examples formatted as strings.

    One row per clean symbol. ``n_holes`` counts gaps of more than one calendar day, including weekends. Counts cover
    the full history, but examples are limited to the first five gaps and six extreme returns.
    """
    return continuity.spot_continuity(MarketData(spark, data_dir).bars).selectExpr(
        "symbol",
        "n_rows",
        "n_holes",
        "array_join(transform(holes_example, hole -> hole.date_after || ':' || hole.gap_days), ',') AS holes_example",
        "n_extreme_returns",
        "array_join(CAST(extreme_examples.date AS ARRAY<STRING>), ',') AS extreme_dates",
    )


def option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each clean snapshot's contracts in total, by expiry and by side.

    ``scope`` identifies each row's aggregation level. A call/put imbalance or a missing expiry suggests a bad pull.
    """
    return chain_profile.option_counts(MarketData(spark, data_dir).quotes)


def open_interest_by_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open interest by expiry for each clean snapshot.

    One row per snapshot and non-null expiry, numbered from the earliest. Shows where positions are concentrated
    within a chain.
    """
    return chain_profile.open_interest_by_expiry(MarketData(spark, data_dir).quotes)


def open_interest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added and removed contracts and open interest changes between consecutive snapshots.

    One row per snapshot and expiry, compared with the underlying's previous snapshot regardless of its age. Open
    interest is compared only for contracts present in both.
    """
    return chain_profile.open_interest_changes(MarketData(spark, data_dir).quotes)


def moneyness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a moneyness histogram with 60 equal-width bins for each clean snapshot.

    Bins span the snapshot's minimum to maximum moneyness, and empty bins are included. A distribution not centered
    near 1 suggests missing strikes on one side or an incorrect spot price.
    """
    return chain_profile.moneyness_histogram(MarketData(spark, data_dir).options)


def missing_mid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing mid-price rate by strike bucket for each snapshot's eight largest expiries.

    Each expiry's contracts are split into 30 buckets by strike rank. One row per non-empty bucket, with the fraction
    of contracts that have no mid price.
    """
    return chain_profile.missing_mid_heatmap(MarketData(spark, data_dir).quotes)


def parity_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the put-call parity residual of each near-the-money pair.

    One row per matched call-put pair struck within 10% of the spot, or of the median strike if the spot is missing.
    Interest and dividends are ignored, so long-dated expiries are flagged more often.
    """
    market = MarketData(spark, data_dir)
    return parity.parity_residuals(market.quotes, market.closes)


def parity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expected snapshot's parity check result and first violations; ``flag_no`` is 0 if there are none.

    A violation is a near-the-money pair more than five cents off parity. All are counted and the first twenty are
    listed. ``reason`` explains why a snapshot could not be checked.
    """
    market = MarketData(spark, data_dir)
    return (
        parity.parity_summary(market.quotes, market.closes, market.expected_snapshots)
        .selectExpr("*", "posexplode_outer(flags) AS (position, flag)")
        .selectExpr(
            *SNAPSHOT_KEY,
            "coalesce(position + 1, 0) AS flag_no",
            "checked",
            "reason",
            "n_flags",
            "flag.*",
        )
    )


def strike_arbitrage_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that violate monotonicity or convexity in strike by more than the bid-ask spread.

    One row per contract and violation type, with the risk-free ``edge`` against the adjacent strikes. In end-of-day
    data, a violation almost always indicates a stale quote.
    """
    return parity.strike_arbitrage_violations(MarketData(spark, data_dir).quotes)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of the relative spread, per underlying and market-wide.

    Market-wide rows have a null underlying. Counts are exact and quantiles have a rank error within about 0.05%.
    Duplicate quotes are included because this query profiles the raw feed.
    """
    return liquidity.spread_quantiles(MarketData(spark, data_dir).raw_quotes)


def approx_contract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly counts of listed contracts and contracts with usable quotes, per underlying and market-wide.

    Market-wide rows have a null underlying. Distinct counts are approximate, with a standard error below 1%. The
    difference between the two counts is the number of listed contracts unavailable for analysis.
    """
    return liquidity.contract_coverage(MarketData(spark, data_dir).raw_quotes)


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean bars with invalid prices or a one-day spike.

    Cleaning only checks that prices are present; this query flags prices that are present but implausible. One row
    per bar and anomaly type.
    """
    return anomalies.find_suspect_bars(MarketData(spark, data_dir).bars)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of a week or more in which the clean close is unchanged.

    One row per run. Runs indicate a trading halt or a stale feed, both of which bias volatility estimates toward 0.
    """
    return anomalies.find_stale_price_runs(MarketData(spark, data_dir).bars)


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean quotes that were unchanged although the spot move implied a price change larger than the spread.

    One row per matching unexpired contract and snapshot, with the date of the earlier identical quote.
    """
    return anomalies.find_stale_quotes(MarketData(spark, data_dir).options)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each expected snapshot's usable contract count with the counts of preceding snapshots.

    One row per underlying and session, classified as ``missing``, ``thin`` or ``ok``. A ``thin`` snapshot was
    typically pulled overnight, when most bids are 0.
    """
    market = MarketData(spark, data_dir)
    return chain_profile.snapshot_completeness(market.quotes, market.expected_snapshots)
