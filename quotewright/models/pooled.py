"""Models of next week's volatility that are trained across all symbols and scored after a cutoff.

Both models are linear in engineered features. Each training iteration is one distributed aggregation and uses
no randomness, so the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotewright.functions.expressions import literal, aliased_columns, over
from quotewright.runtime import checkpoint
from quotewright.sources.schemas import BAR_KEY, SYMBOL_KEY

SPIKE_RATIO = 1.5

_COLUMNS = [
    "log_return",
    "rv_1",
    "rv_5",
    "rv_22",
    "rv_all",
    "vol_index",
    "days_to_earnings",
    "days_to_macro",
]
# Earnings exactly a week ahead fall within the target window only if they are announced before the close.
_EARNINGS_FLAGS = [
    "if(days_to_earnings < 7, 1D, 0D)",
    "if(days_to_earnings = 7, 1D, 0D)",
]
_MACRO_FLAG = "if(days_to_macro <= 7, 1D, 0D)"


def _dampen_volatility(volatility: str) -> str:
    """Apply ``asinh``, which is near-linear at typical levels and logarithmic above, so bad prices cannot dominate a fit."""
    return f"asinh({volatility})"


# The volatility index as a fraction, with nulls imputed at its typical level.
_MARKET_VOL = _dampen_volatility("coalesce(vol_index, 20D) / 100")
_FORECAST_FEATURES = [
    *map(
        _dampen_volatility,
        [
            "rv_1",
            "rv_5",
            "rv_22",
            "rv_all",
            "least(rv_22, rv_all)",
            "if(log_return < 0, rv_1, 0D)",
        ],
    ),
    *(
        f"{scale} * {_dampen_volatility('rv_all')}"
        for scale in [*_EARNINGS_FLAGS, _MARKET_VOL]
    ),
    _MACRO_FLAG,
    _MARKET_VOL,
]
_SPIKE_FEATURES = [
    *(f"ln({name} + 0.01D)" for name in ("rv_1", "rv_5", "rv_22", "rv_all")),
    *_EARNINGS_FLAGS,
    _MACRO_FLAG,
    _MARKET_VOL,
]


def _train_test_split(features: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into a training set (target known by ``cutoff``) and a test set (dated after it)."""
    labelled = checkpoint(
        features.filter("target_5 IS NOT NULL").selectExpr(
            *BAR_KEY, *_COLUMNS, "target_5", "end_5"
        )
    )
    return labelled.filter(f"end_5 <= {literal(cutoff)}"), labelled.filter(
        f"date > {literal(cutoff)}"
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_exprs: Sequence[str],
    label: str,
) -> str:
    """Fit the estimator and return its linear predictor as a SQL expression, so that scoring stays in codegen.

    Coefficients are rounded to six decimals, because further digits only reflect summation order.
    """
    feature_vector = array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    model = estimator.fit(
        train_df.select(
            feature_vector.alias("features"), *aliased_columns(label=f"double({label})")
        )
    )
    weights = (
        f"double('{weight:.6f}')"
        for weight in [model.intercept, *model.coefficients.toArray()]
    )
    return " + ".join(
        f"{weight} * ({term})" for weight, term in zip(weights, ["1", *feature_exprs])
    )


def _is_spike(ratio: float) -> str:
    return f"target_5 > {literal(ratio)} * rv_22"


def _fit_forecast(train_df: DataFrame) -> str:
    """Fit the forecast and return it as SQL. Falls back to last month's volatility if there is no training data."""
    estimator = LinearRegression(solver="normal", regParam=1e-5)
    predictor = (
        "rv_22"
        if train_df.isEmpty()
        else _fit_linear_predictor(estimator, train_df, _FORECAST_FEATURES, "target_5")
    )
    return f"greatest(0D, {predictor})"


def _fit_spike_probability(train_df: DataFrame, ratio: float) -> str:
    """Fit the spike probability and return it as SQL. Falls back to 0.5 if there is no training data."""
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5)
    log_odds = (
        "0D"
        if train_df.isEmpty()
        else _fit_linear_predictor(
            estimator, train_df, _SPIKE_FEATURES, _is_spike(ratio)
        )
    )
    return f"1 / (1 + exp(-({log_odds})))"


def volatility_forecast(features: DataFrame, cutoff: date) -> DataFrame:
    """Forecast ``target_5`` for the labelled rows after ``cutoff``."""
    train_df, test_df = _train_test_split(features, cutoff)
    return test_df.selectExpr(
        *BAR_KEY, f"{_fit_forecast(train_df)} AS forecast", "target_5 AS actual"
    )


def spike_signal(
    features: DataFrame, cutoff: date, ratio: float = SPIKE_RATIO
) -> DataFrame:
    """Return the predicted spike probability and the actual outcome for the labelled rows after ``cutoff``.

    A spike means that next week's volatility exceeds ``ratio`` times last month's.
    """
    train_df, test_df = _train_test_split(features, cutoff)
    probability = _fit_spike_probability(train_df, ratio)
    return test_df.selectExpr(
        *BAR_KEY, f"{probability} AS probability", f"{_is_spike(ratio)} AS is_spike"
    )


def volatility_outlook(features: DataFrame, ratio: float = SPIKE_RATIO) -> DataFrame:
    """Train both models on all labelled rows and score each symbol's latest date."""
    is_latest = f"lead(date) {over(SYMBOL_KEY, 'date')} IS NULL AS is_latest"
    daily_features = checkpoint(
        features.selectExpr(*BAR_KEY, *_COLUMNS, "target_5", is_latest)
    )
    train_df = daily_features.filter("target_5 IS NOT NULL")
    return daily_features.filter("is_latest").selectExpr(
        *BAR_KEY,
        "rv_22",
        f"{_fit_forecast(train_df)} AS forecast",
        f"{_fit_spike_probability(train_df, ratio)} AS spike_probability",
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the row count, RMSE and bias of ``forecast`` against ``actual``."""
    errors = forecasts.selectExpr("forecast - actual AS error")
    return errors.selectExpr(
        "count(*) AS n_rows", "sqrt(avg(error * error)) AS rmse", "avg(error) AS bias"
    )


def evaluate_signals(signals: DataFrame, n_buckets: int = 4096) -> DataFrame:
    """Return one row with the row count and the exact ROC AUC, counting ties as half.

    The AUC is the fraction of (spike, non-spike) pairs that are ranked correctly. Pairs are counted within
    each probability bucket and then across bucket totals, which avoids a global sort.
    """
    class_counts = signals.groupBy("probability").agg(
        *aliased_columns(spikes="count_if(is_spike)", quiet="count_if(NOT is_spike)")
    )
    buckets = (
        class_counts.selectExpr("*", f"floor(probability * {n_buckets}) AS band")
        .selectExpr(
            "*", f"sum(quiet) {over(['band'], 'probability')} - quiet / 2 AS below"
        )
        .groupBy("band")
        .agg(
            *aliased_columns(
                spikes="sum(spikes)", quiet="sum(quiet)", ranked="sum(spikes * below)"
            )
        )
    )
    return buckets.selectExpr(
        "*", "double(sum(quiet) OVER (ORDER BY band) - quiet) AS below"
    ).selectExpr(
        "coalesce(sum(spikes + quiet), 0L) AS n_rows",
        "try_divide(sum(ranked + spikes * below), double(sum(spikes)) * sum(quiet)) AS auc",
    )
