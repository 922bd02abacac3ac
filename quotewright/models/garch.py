"""Per-symbol GARCH(1,1) (Bollerslev, 1986) and asymmetric GJR-GARCH (Glosten, Jagannathan and Runkle, 1993) models.

Both use variance targeting: the long-run variance is the mean squared training return, and no mean is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotewright.functions.batches import (
    map_batches,
    minimize_in_box,
    collect_arrays_by_key,
    to_padded_matrix,
)
from quotewright.functions.expressions import literal
from quotewright.functions.statistics import annualized_volatility
from quotewright.models.features import HORIZONS, with_targets
from quotewright.runtime import register_pickle_by_value
from quotewright.sources.schemas import SYMBOL_KEY, to_ddl

register_pickle_by_value(__name__)

MIN_TRAINING_RETURNS = 250
MAX_PERSISTENCE = 0.999 - 1e-12

# Number of grid points for persistence, the ARCH term's share of it, and the asymmetry of that term.
_GRIDS = {"garch": (12, 12), "gjr": (12, 12, 3)}
_SEARCH_STEPS = 20
_PARAMETERS = ["long_run_variance", "alpha", "beta", "gamma"]


def _to_coefficients(point: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map the unit box onto exactly the admissible region of ``alpha``, ``beta`` and ``gamma``.

    Resolution is highest near full persistence and a small ARCH effect, where the likelihood changes fastest.
    """
    persistence = 1 - (1 - MAX_PERSISTENCE) ** point[0]
    arch_effect = persistence * point[1] ** 3
    asymmetry = point[2] if len(point) > 2 else np.zeros_like(arch_effect)
    return (
        arch_effect * (1 - asymmetry),
        persistence - arch_effect,
        2 * arch_effect * asymmetry,
    )


def _conditional_variances(
    shocks: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the one-step-ahead variance after each row of ``shocks``. Both are scaled to a long-run variance of 1."""
    variance = 1.0
    omega = 1 - alpha - beta - gamma / 2
    for shock_sq, negative_shock_sq in zip(shocks**2, np.minimum(shocks, 0) ** 2):
        variance = (
            omega + alpha * shock_sq + gamma * negative_shock_sq + beta * variance
        )
        yield variance


def _fit_batch(histories: pd.DataFrame) -> pd.DataFrame:
    long_run_var = np.array([np.mean(returns**2) for returns in histories.log_return])
    padded = to_padded_matrix(histories.log_return) / np.sqrt(long_run_var)
    shocks = np.nan_to_num(padded)
    present = 1.0 * ~np.isnan(padded)
    n_train = histories.log_return.map(len)

    def deviance(point: np.ndarray) -> np.ndarray:
        total = shocks[0] ** 2
        for variance, shock_sq, weight in zip(
            _conditional_variances(shocks, *_to_coefficients(point)),
            shocks[1:] ** 2,
            present[1:],
        ):
            total = total + (weight * np.log(variance) + shock_sq / variance)
        return total

    fits = []
    for model, grid in _GRIDS.items():
        optimum = minimize_in_box(deviance, grid, _SEARCH_STEPS)
        parameters = dict(zip(_PARAMETERS, (long_run_var, *_to_coefficients(optimum))))
        log_likelihood = -0.5 * (
            deviance(optimum) + n_train * np.log(2 * np.pi * long_run_var)
        )
        fits.append(
            histories[SYMBOL_KEY].assign(
                model=model,
                n_train=n_train,
                **parameters,
                log_likelihood=log_likelihood,
            )
        )
    return pd.concat(fits)


def _filter_batch(fitted: pd.DataFrame) -> pd.DataFrame:
    long_run_var, *coefficients = (fitted[name].to_numpy() for name in _PARAMETERS)
    paths = long_run_var * np.array(
        list(
            _conditional_variances(
                to_padded_matrix(fitted.log_return) / np.sqrt(long_run_var),
                *coefficients,
            )
        )
    )
    return fitted.assign(
        next_variance=[path[: len(dates)] for path, dates in zip(paths.T, fitted.date)]
    )


def garch_fit(
    returns: DataFrame, cutoff: date, min_returns: int = MIN_TRAINING_RETURNS
) -> DataFrame:
    """Fit both models per symbol by maximum likelihood, using returns up to and including ``cutoff``."""
    histories = collect_arrays_by_key(
        returns.where(f"date <= {literal(cutoff)}"), SYMBOL_KEY, ["date", "log_return"]
    ).drop("date")
    valid_histories = histories.where(
        f"size(log_return) >= {max(min_returns, 2)} AND exists(log_return, r -> r <> 0)"
    )
    estimates_ddl = ", ".join(
        f"{name} DOUBLE" for name in [*_PARAMETERS, "log_likelihood"]
    )
    return map_batches(
        valid_histories,
        _fit_batch,
        f"symbol STRING, model STRING, n_train BIGINT, {estimates_ddl}",
    ).selectExpr(
        "symbol",
        "model",
        "n_train",
        "long_run_variance",
        "long_run_variance * (1 - alpha - beta - gamma / 2) AS omega",
        "alpha",
        "beta",
        "gamma",
        "log_likelihood",
    )


def garch_forecast(returns: DataFrame, fits: DataFrame, cutoff: date) -> DataFrame:
    """Forecast volatility for each fitted model and horizon on every date after ``cutoff``."""
    target_cols = [f"target_{n}" for n in HORIZONS]
    histories = collect_arrays_by_key(
        with_targets(returns), SYMBOL_KEY, ["date", "log_return", *target_cols]
    )
    fitted = fits.selectExpr("symbol", "model", *_PARAMETERS).join(histories, "symbol")

    def forecast_struct(n: int) -> str:
        mean_weight = f"(1 - pow(persistence, {n})) / (1 - persistence) / {n}"
        forecast = annualized_volatility(
            f"long_run_variance + {mean_weight} * (next_variance - long_run_variance)"
        )
        return f"struct({n} AS horizon, {forecast} AS forecast, target_{n} AS actual)"

    return (
        map_batches(
            fitted,
            _filter_batch,
            to_ddl(dict(fitted.dtypes, next_variance="ARRAY<DOUBLE>")),
        )
        .selectExpr(
            "symbol",
            "model",
            *_PARAMETERS,
            "alpha + beta + gamma / 2 AS persistence",
            f"inline(arrays_zip(date, next_variance, {', '.join(target_cols)}))",
        )
        .where(f"date > {literal(cutoff)}")
        .selectExpr("*", f"inline(array({', '.join(map(forecast_struct, HORIZONS))}))")
        .selectExpr(
            "symbol",
            "model",
            "horizon",
            "date",
            "alpha",
            "beta",
            "gamma",
            "forecast",
            "actual",
        )
    )
