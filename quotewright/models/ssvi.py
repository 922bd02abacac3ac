"""Calibrate one arbitrage-free volatility surface per snapshot, in the SSVI form of Gatheral and Jacquier (2014).

Total variance at log forward moneyness ``k`` is ``theta / 2 * (1 + rho * x + sqrt((x + rho)^2 + 1 - rho^2))``
with ``x = k * eta / sqrt(theta * (1 + theta))``. There is no butterfly arbitrage if
``eta^2 * (1 + |rho|) <= 4`` and no calendar arbitrage if ``theta`` is non-decreasing in time. The calibration
is constrained to such surfaces, so bad quotes can worsen the fit but cannot introduce arbitrage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotewright.functions.batches import (
    map_batches,
    minimize_in_box,
    collect_arrays_by_key,
)
from quotewright.functions.black_scholes import with_black_scholes
from quotewright.functions.expressions import aliased_columns
from quotewright.operators.quotes import IS_CALL_OR_PUT
from quotewright.operators.rates import DAYS_PER_YEAR, with_rate_and_years
from quotewright.operators.surface import filter_out_of_the_money
from quotewright.runtime import register_pickle_by_value
from quotewright.sources.schemas import EXPIRY_KEY, SNAPSHOT_KEY

register_pickle_by_value(__name__)

MAX_SKEW = 0.95
# Pseudo-Huber loss scale: larger relative volatility errors are penalised linearly, which limits outlier influence.
ERROR_SCALE = 0.02

_MARKET_COLUMNS = [*SNAPSHOT_KEY, "spot", "rate"]
_ALTERNATIONS = 3


def _to_shape_params(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map the unit square to ``rho`` and ``eta`` values that are free of butterfly arbitrage."""
    rho = MAX_SKEW * (2 * point[0] - 1)
    return rho, (0.01 + 0.98 * point[1]) ** 2 * 2 / np.sqrt(1 + np.abs(rho))


class _QuoteBatch:
    """Quotes for a batch of snapshots, stored as flat arrays sorted by snapshot and expiry."""

    def __init__(self, snapshots: pd.DataFrame):
        self.days, self.k, self.vol = (
            np.concatenate(snapshots[name]) for name in ("days", "k", "implied_vol")
        )
        self.snapshot = np.repeat(np.arange(len(snapshots)), snapshots.k.map(len))
        is_new_snapshot = np.diff(self.snapshot, prepend=-1) != 0
        is_new_expiry = is_new_snapshot | (np.diff(self.days, prepend=0) != 0)
        self.snapshot_starts = np.flatnonzero(is_new_snapshot)
        self.expiry_starts = np.flatnonzero(is_new_expiry)
        self.expiry = np.cumsum(is_new_expiry) - 1
        self.total_variance = self.vol**2 * self.days / DAYS_PER_YEAR

    def fitted_ratio(
        self, theta: np.ndarray, rho: np.ndarray, eta: np.ndarray
    ) -> np.ndarray:
        """Return the ratio of fitted to quoted volatility for each quote."""
        theta = theta[self.expiry]
        rho = rho[..., self.snapshot]
        x = eta[..., self.snapshot] * (self.k / np.sqrt(theta * (1 + theta)))
        return np.sqrt(
            (1 + rho * x + np.sqrt(x * (x + 2 * rho) + 1))
            * (theta / 2 / self.total_variance)
        )

    def levels(self, theta_estimates: np.ndarray) -> np.ndarray:
        """Return ``theta`` for each expiry as the median of its per-quote estimates.

        The medians are made non-decreasing within each snapshot by averaging their upper and lower monotone envelopes.
        """
        theta = pd.Series(theta_estimates).groupby(self.expiry).median()
        snapshot = self.snapshot[self.expiry_starts]
        lower_envelope = theta[::-1].groupby(snapshot[::-1]).cummin().to_numpy()[::-1]
        return (theta.groupby(snapshot).cummax().to_numpy() + lower_envelope) / 2

    def best_shape(self, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit each snapshot's ``rho`` and ``eta`` with ``theta`` held fixed."""

        def loss(points: np.ndarray) -> np.ndarray:
            points = np.broadcast_to(
                points, (*points.shape[:2], len(self.snapshot_starts))
            )
            errors = self.fitted_ratio(theta, *_to_shape_params(points)) - 1
            return np.add.reduceat(
                np.sqrt(errors**2 + ERROR_SCALE**2), self.snapshot_starts, axis=1
            )

        return _to_shape_params(minimize_in_box(loss, (6, 6), steps=10))


def _calibrate_batch(snapshots: pd.DataFrame) -> pd.DataFrame:
    quotes = _QuoteBatch(snapshots)
    theta = quotes.levels(quotes.total_variance)
    for _ in range(_ALTERNATIONS):
        rho, eta = quotes.best_shape(theta)
        for _ in range(2):
            theta = quotes.levels(
                theta[quotes.expiry] / quotes.fitted_ratio(theta, rho, eta) ** 2
            )
    errors = pd.Series(np.abs(quotes.vol * (quotes.fitted_ratio(theta, rho, eta) - 1)))
    surfaces = snapshots[_MARKET_COLUMNS].assign(rho=rho, eta=eta)
    return surfaces.iloc[quotes.snapshot[quotes.expiry_starts]].assign(
        days=quotes.days[quotes.expiry_starts],
        atm_variance=theta,
        n_quotes=np.bincount(quotes.expiry),
        median_error=errors.groupby(quotes.expiry).median().to_numpy(),
    )


def calibrate_surfaces(options: DataFrame, bill_rates: DataFrame) -> DataFrame:
    """Return one row per snapshot and quoted expiry, with the snapshot's ``rho`` and ``eta`` and the expiry's ``theta``.

    ``atm_variance`` is ``theta``, and ``median_error`` is the median absolute error against the quoted volatilities.
    Each out-of-the-money quote contributes to both as a separate observation.
    """
    otm_options = with_rate_and_years(
        filter_out_of_the_money(options).where("spot > 0"), bill_rates
    )
    quotes = otm_options.selectExpr(
        "*", "datediff(expiry, date) AS days", "ln(moneyness) - rate * years AS k"
    )
    schema = """underlying STRING, date DATE, spot DOUBLE, rate DOUBLE, rho DOUBLE, eta DOUBLE,
                days INT, atm_variance DOUBLE, n_quotes BIGINT, median_error DOUBLE"""
    return (
        map_batches(
            collect_arrays_by_key(
                quotes, _MARKET_COLUMNS, ["days", "k", "implied_vol"]
            ),
            _calibrate_batch,
            schema,
        )
        .selectExpr(
            "*", "date_add(date, days) AS expiry", f"days / {DAYS_PER_YEAR} AS years"
        )
        .selectExpr(
            *EXPIRY_KEY,
            "years",
            "spot",
            "rate",
            "rho",
            "eta",
            "atm_variance",
            "sqrt(atm_variance / years) AS atm_vol",
            "n_quotes",
            "median_error",
        )
    )


def price_on_surface(contracts: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Add ``surface_vol``, ``model_price`` and ``delta`` to the unexpired contracts of calibrated snapshots.

    Strikes and expiries need not be quoted. ``theta`` is interpolated linearly in time between quoted expiries and
    extrapolated at the nearest expiry's volatility outside them, so it remains non-decreasing.
    """
    pillars = surfaces.groupBy(*_MARKET_COLUMNS, "rho", "eta").agg(
        *aliased_columns(pillars="collect_list(struct(years, atm_variance))")
    )
    interpolated_theta = """coalesce(
        near.atm_variance + (far.atm_variance - near.atm_variance) * (years - near.years) / (far.years - near.years),
        near.atm_variance * years / near.years,
        far.atm_variance * years / far.years)"""
    total_variance = "level / 2 * (1 + rho * x + sqrt(x * (x + 2 * rho) + 1))"
    contracts_with_vol = (
        contracts.where(f"{IS_CALL_OR_PUT} AND expiry > date AND strike > 0")
        .selectExpr("*", f"datediff(expiry, date) / {DAYS_PER_YEAR} AS years")
        .join(pillars, SNAPSHOT_KEY)
        .selectExpr(
            "*",
            "array_max(filter(pillars, pillar -> pillar.years <= years)) AS near",
            "array_min(filter(pillars, pillar -> pillar.years > years)) AS far",
        )
        .selectExpr("*", f"{interpolated_theta} AS level")
        .selectExpr(
            "*",
            "(ln(strike / spot) - rate * years) * eta / sqrt(level * (1 + level)) AS x",
        )
        .selectExpr(
            *contracts.columns,
            "spot",
            "rate",
            "years",
            f"sqrt({total_variance} / years) AS surface_vol",
        )
    )
    priced = with_black_scholes(contracts_with_vol, "surface_vol")
    return priced.selectExpr(*contracts.columns, "surface_vol", "model_price", "delta")
