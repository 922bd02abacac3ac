"""Heterogeneous autoregressive (HAR) model (Corsi, 2009): regress future volatility on its daily, weekly and monthly lags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from quotewright.functions.expressions import (
    CUMULATIVE_FRAME,
    literal,
    aliased_columns,
    over,
)
from quotewright.functions.joins import asof_join
from quotewright.functions.statistics import LeastSquares
from quotewright.models.features import HORIZONS

MIN_TRAINING_ROWS = 100

_MODEL_KEY = ["symbol", "horizon"]
_REGRESSION = LeastSquares("actual", ["rv_1", "rv_5", "rv_22"])


def _explode_horizons(features: DataFrame) -> DataFrame:
    horizon_structs = ", ".join(
        f"struct({n} AS horizon, target_{n} AS actual, end_{n} AS known_on)"
        for n in HORIZONS
    )
    return features.selectExpr("*", f"inline(array({horizon_structs}))")


def fit_har(
    features: DataFrame, cutoff: date, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Fit the coefficients per symbol and horizon, using only targets known by ``cutoff``."""
    training = _explode_horizons(features).filter(f"known_on <= {literal(cutoff)}")
    moments = training.groupBy(*_MODEL_KEY).agg(
        *aliased_columns(**_REGRESSION.moments())
    )
    return (
        _REGRESSION.solve(moments)
        .filter(f"n >= {min_rows} AND is_unique")
        .selectExpr(
            *_MODEL_KEY,
            "n AS n_train",
            "intercept",
            "beta_rv_1 AS beta_day",
            "beta_rv_5 AS beta_week",
            "beta_rv_22 AS beta_month",
            "r_squared",
        )
    )


def har_walk_forward(
    features: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Add an out-of-sample ``forecast`` per horizon, from a model refitted at the start of every month.

    Refits are incremental: each adds one month's sums to the running totals instead of rescanning the history.
    """
    samples = _explode_horizons(features)
    sum_exprs = _REGRESSION.sums()
    cumulative_sums = (
        samples.filter("known_on IS NOT NULL")
        .selectExpr("*", "last_day(known_on) AS month_end")
        .groupBy(*_MODEL_KEY, "month_end")
        .agg(*aliased_columns(**sum_exprs))
        .selectExpr(
            *_MODEL_KEY,
            "month_end",
            *(
                f"sum({s}) {over(_MODEL_KEY, 'month_end', CUMULATIVE_FRAME)} AS {s}"
                for s in sum_exprs
            ),
        )
    )
    fits = _REGRESSION.solve(_REGRESSION.moments_from_sums(cumulative_sums)).selectExpr(
        *_MODEL_KEY,
        "month_end AS date",
        "n AS n_train",
        "is_unique",
        "intercept",
        *(f"beta_{name}" for name in _REGRESSION.regressors),
    )
    prediction_expr = " + ".join(
        ["intercept", *(f"beta_{name} * {name}" for name in _REGRESSION.regressors)]
    )
    return (
        asof_join(samples, fits, _MODEL_KEY, strict=True)
        .filter(f"n_train >= {min_rows} AND is_unique")
        .selectExpr(
            *samples.columns, "n_train", f"greatest(0D, {prediction_expr}) AS forecast"
        )
    )


def forecast_evaluation(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE and bias of the HAR ``forecast`` and the ``ewma_vol`` and ``rv_22`` baselines on the same dates.

    Returns one row per symbol, horizon and model, plus rows with a null symbol that aggregate over all symbols.
    """
    forecast_cols = {"har": "forecast", "ewma": "ewma_vol", "trailing": "rv_22"}
    error_structs = ", ".join(
        f"struct('{model}' AS model, sum({col} - actual) AS errors, sum(({col} - actual) * ({col} - actual)) AS squares)"
        for model, col in forecast_cols.items()
    )
    return (
        forecasts.filter("actual IS NOT NULL")
        .groupBy(*_MODEL_KEY)
        .agg(*aliased_columns(n="count(*)", models=f"array({error_structs})"))
        .selectExpr(*_MODEL_KEY, "n", "inline(models)")
        .groupingSets(
            [[*_MODEL_KEY, "model"], ["horizon", "model"]], *_MODEL_KEY, "model"
        )
        .agg(
            *aliased_columns(
                n_forecasts="sum(n)",
                rmse="sqrt(sum(squares) / sum(n))",
                bias="sum(errors) / sum(n)",
            )
        )
    )
