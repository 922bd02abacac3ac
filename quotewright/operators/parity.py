"""Arbitrage checks on quotes: put-call parity, and price monotonicity and convexity across strikes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.expressions import (
    CUMULATIVE_FRAME,
    columns,
    literal,
    aliased_columns,
    over,
)
from quotewright.operators.quotes import IS_CALL_OR_PUT, attach_spot
from quotewright.sources.schemas import EXPIRY_KEY, QUOTE_KEY, SNAPSHOT_KEY

PARITY_TOLERANCE = 0.05
N_FLAG_EXAMPLES = 20
MIN_EDGE = 1e-6

NEAR_THE_MONEY = "(try_divide(strike, atm) >= 0.9D AND try_divide(strike, atm) <= 1.1D)"
# Put-call parity residual in price units, ignoring interest and dividends.
RESIDUAL = "((call_mid - put_mid) - (atm - strike))"
IS_COMPARED = f"(is_pair AND {NEAR_THE_MONEY})"


def is_flagged(tolerance: float) -> str:
    """Return a SQL predicate for near-the-money pairs whose absolute parity residual exceeds ``tolerance``."""
    return f"({IS_COMPARED} AND abs({RESIDUAL}) > {literal(tolerance)})"


def pair_calls_puts(quotes: DataFrame, price_expr: str = "mid") -> DataFrame:
    """Pivot to one row per snapshot, expiry and strike, with ``call_mid`` and ``put_mid`` (null if missing)."""
    price_aggs = aliased_columns(
        call_mid=f"max(if(cp = 'C', {price_expr}, NULL))",
        put_mid=f"max(if(cp = 'P', {price_expr}, NULL))",
    )
    return (
        quotes.groupBy(*EXPIRY_KEY, "strike")
        .agg(*price_aggs, *aliased_columns(n_quotes="count(*)"))
        .selectExpr(
            "*",
            "expiry IS NOT NULL AND call_mid IS NOT NULL AND put_mid IS NOT NULL AS is_pair",
        )
    )


def _with_residuals(strikes: DataFrame, bars: DataFrame, tolerance: float) -> DataFrame:
    median_strike = (
        f"median(if(is_pair AND spot IS NULL, strike, NULL)) {over(EXPIRY_KEY)}"
    )
    return (
        attach_spot(strikes, bars)
        .selectExpr("*", f"coalesce(spot, {median_strike}) AS atm")
        .selectExpr(
            "*", f"{RESIDUAL} AS residual", f"{is_flagged(tolerance)} AS flagged"
        )
    )


def strike_residuals(
    quotes: DataFrame, bars: DataFrame, tolerance: float = PARITY_TOLERANCE
) -> DataFrame:
    """Return every strike of every expiry, paired or not, with its ``n_quotes``, ``spot`` and parity residual."""
    return _with_residuals(pair_calls_puts(quotes), bars, tolerance)


def parity_residuals(
    quotes: DataFrame, bars: DataFrame, tolerance: float = PARITY_TOLERANCE
) -> DataFrame:
    """Compute the parity residual of each call-put pair struck within 10% of the at-the-money level.

    The at-the-money level is the clean close, falling back to the expiry's median paired strike.
    """
    return (
        _with_residuals(pair_calls_puts(quotes).filter("is_pair"), bars, tolerance)
        .filter(NEAR_THE_MONEY)
        .selectExpr(
            *EXPIRY_KEY,
            "strike",
            "call_mid",
            "put_mid",
            "atm",
            "spot IS NOT NULL AS from_spot",
            "residual",
            "flagged",
        )
    )


def parity_summary(
    quotes: DataFrame,
    bars: DataFrame,
    requested_snapshots: DataFrame,
    tolerance: float = PARITY_TOLERANCE,
    n_examples: int = N_FLAG_EXAMPLES,
) -> DataFrame:
    """Report whether parity was ``checked`` for each requested snapshot, the ``reason`` if not, and any violations.

    ``n_flags`` counts all violations, while ``flags`` lists the first ``n_examples`` by expiry and strike.
    """
    expiry_aggs = aliased_columns(
        n_pairs="count_if(is_pair)",
        n_flags="count_if(flagged)",
        flags=f"collect_list(if(flagged AND flag_no <= {n_examples}, struct(expiry, strike, residual), NULL))",
    )
    snapshot_aggs = aliased_columns(
        n_pairs="sum(n_pairs)",
        n_flags="sum(n_flags)",
        flags=f"slice(sort_array(flatten(collect_list(flags))), 1, {n_examples})",
    )
    snapshot_flags = (
        strike_residuals(quotes, bars, tolerance)
        .selectExpr(
            "*",
            f"count_if(flagged) {over(EXPIRY_KEY, 'strike', CUMULATIVE_FRAME)} AS flag_no",
        )
        .groupBy(*EXPIRY_KEY)
        .agg(*expiry_aggs)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*snapshot_aggs)
    )
    return requested_snapshots.join(snapshot_flags, SNAPSHOT_KEY, "left").selectExpr(
        *SNAPSHOT_KEY,
        "coalesce(n_pairs > 0, false) AS checked",
        "CASE WHEN n_pairs IS NULL THEN 'no options' WHEN n_pairs = 0 THEN 'no matching call-put pairs' END AS reason",
        "if(n_pairs > 0, n_flags, NULL) AS n_flags",
        "coalesce(flags, array()) AS flags",
    )


def strike_arbitrage_violations(
    quotes: DataFrame, min_edge: float = MIN_EDGE
) -> DataFrame:
    """Find contracts whose bid exceeds the cost of hedging them with adjacent strikes.

    A ``vertical`` hedges with the adjacent strike that is deeper in the money, and a ``butterfly`` with a
    weighted combination of both adjacent strikes.
    """
    strike_window = over([*EXPIRY_KEY, "cp"], "strike")
    adjacent_cols = columns(
        ask_below=f"lag(ask) {strike_window}",
        ask_above=f"lead(ask) {strike_window}",
        strike_below=f"lag(strike) {strike_window}",
        strike_above=f"lead(strike) {strike_window}",
    )
    edges = """array(
        struct('vertical' AS kind, bid - if(cp = 'C', ask_below, ask_above) AS edge),
        struct('butterfly' AS kind, bid - (weight * ask_below + (1 - weight) * ask_above) AS edge))"""
    return (
        quotes.filter(f"{IS_CALL_OR_PUT} AND expiry IS NOT NULL")
        .withColumns(adjacent_cols)
        .selectExpr(
            "*", "(strike_above - strike) / (strike_above - strike_below) AS weight"
        )
        .selectExpr(*QUOTE_KEY, f"inline({edges})")
        .filter(f"edge > {literal(min_edge)}")
    )
