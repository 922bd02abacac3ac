"""A two-state hidden Markov model per symbol (Hamilton, 1989), fitted by expectation-maximization (EM).

In each state, the symbol and market returns are jointly normal with zero mean. The density is factored into the
symbol's marginal and the market's conditional density, so a day without a market return omits the second factor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotewright.functions.batches import (
    map_batches,
    collect_arrays_by_key,
    to_padded_matrix,
)
from quotewright.functions.expressions import over
from quotewright.functions.statistics import annualized_volatility
from quotewright.operators.correlation import with_market_return
from quotewright.runtime import register_pickle_by_value
from quotewright.sources.schemas import BAR_KEY, SYMBOL_KEY

register_pickle_by_value(__name__)

# With fewer returns than this, the fit is dominated by the priors.
MIN_RETURNS = 60
# Returns are clipped at this many standard deviations so that an isolated jump is not classified as a regime.
CLIP_DEVIATIONS = 4
# Minimum state variance as a fraction of the overall variance, so that a state cannot collapse onto stale prices.
VARIANCE_FLOOR = 0.2
# Transition pseudocounts from the calm and stress states; they favor persistent states.
PRIOR_TRANSITIONS = np.array([[20.0, 0.5], [1.0, 20.0]])[:, :, None]

# A fit has converged when no smoothed probability changes by more than this in one iteration.
TOLERANCE = 1e-3
MAX_ITERATIONS = 300

_PARAMETERS = ["calm_variance", "stress_variance", "calm_to_stress", "stress_to_calm"]


def _forward_backward(density: np.ndarray, transition: np.ndarray, present: np.ndarray):
    """Return the filtered and smoothed probabilities, shaped ``(day, state, symbol)``, and expected transition counts."""
    filtered = np.empty_like(density)
    predicted = np.empty_like(density)
    prior = np.stack([transition[1, 0], transition[0, 1]]) / (
        transition[1, 0] + transition[0, 1]
    )
    for day, likelihood in enumerate(density):
        predicted[day], joint = prior, prior * likelihood
        filtered[day] = joint / (joint[0] + joint[1])
        prior = filtered[day, 0] * transition[0] + filtered[day, 1] * transition[1]
    smoothed = filtered.copy()
    for day in range(len(density) - 1, 0, -1):
        ratio = smoothed[day] / predicted[day]
        smoothed[day - 1] *= transition[:, 0] * ratio[0] + transition[:, 1] * ratio[1]
    counts = transition * np.einsum(
        "tis,tjs->ijs", filtered[:-1], (present * smoothed / predicted)[1:]
    )
    return filtered, smoothed, counts


def _fit_batch(histories: pd.DataFrame) -> pd.DataFrame:
    asset, market = (
        to_padded_matrix(histories[name])[:, None] for name in ("own", "market")
    )
    present = ~np.isnan(asset)
    has_market = ~np.isnan(market)
    asset = np.nan_to_num(asset)
    market = np.nan_to_num(market)

    def weighted_mean(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (weights * values).sum(axis=0) / (weights.sum(axis=0) + 1e-12)

    variance = residual_var = np.array([[0.6], [2.5]])
    slope = 0.0
    counts = np.zeros((2, 2, len(histories)))
    smoothed = np.full((len(asset), 2, len(histories)), np.inf)
    for iterations_left in reversed(range(MAX_ITERATIONS)):
        transition = (counts + PRIOR_TRANSITIONS) / (counts + PRIOR_TRANSITIONS).sum(
            axis=1, keepdims=True
        )
        deviance = present * (np.log(variance) + asset**2 / variance)
        deviance += has_market * (
            np.log(residual_var) + (market - slope * asset) ** 2 / residual_var
        )
        density = np.exp((deviance.min(axis=1, keepdims=True) - deviance) / 2)
        prev_smoothed = smoothed
        filtered, smoothed, expected_counts = _forward_backward(
            density, transition, present
        )
        # Freeze the parameters of converged symbols so that their results do not depend on the rest of the batch.
        unconverged = (present & (np.abs(smoothed - prev_smoothed) > TOLERANCE)).any(
            axis=(0, 1)
        )
        if not (iterations_left and unconverged.any()):
            break
        weights = smoothed * has_market
        counts = np.where(unconverged, expected_counts, counts)
        variance = np.where(
            unconverged,
            np.maximum(weighted_mean(asset**2, smoothed * present), VARIANCE_FLOOR),
            variance,
        )
        slope = np.where(
            unconverged,
            weighted_mean(asset * market, weights)
            / np.maximum(weighted_mean(asset**2, weights), VARIANCE_FLOOR),
            slope,
        )
        residual_var = np.where(
            unconverged,
            np.maximum(
                weighted_mean((market - slope * asset) ** 2, weights), VARIANCE_FLOOR
            ),
            residual_var,
        )

    symbol_idx = np.arange(len(histories))
    stress_state = (variance[1] >= variance[0]).astype(int)
    path_selectors = list(zip(symbol_idx, stress_state, histories.own.map(len)))
    return histories[["symbol", "scale", "date"]].assign(
        filtered=[filtered[:n_days, state, i] for i, state, n_days in path_selectors],
        smoothed=[
            smoothed[:n_days, state, i].clip(0, 1)
            for i, state, n_days in path_selectors
        ],
        converged=~unconverged,
        calm_variance=variance[1 - stress_state, symbol_idx],
        stress_variance=variance[stress_state, symbol_idx],
        calm_to_stress=transition[1 - stress_state, stress_state, symbol_idx],
        stress_to_calm=transition[stress_state, 1 - stress_state, symbol_idx],
    )


def hidden_regime_model(
    returns: DataFrame, index_levels: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return the stress-state probability and the fitted model parameters for each symbol and date.

    ``stress_probability`` is conditioned on the full history and ``filtered_probability`` only on returns up to that
    date, though both use parameters fitted on the full history. The two transition probabilities are per session.

    ``status`` is ``ok`` or the reason the fit is unreliable: ``never_moves`` (the model columns are null),
    ``short_history`` or ``not_converged``.
    """

    def rms_expr(name: str) -> str:
        return f"sqrt(avg({name} * {name}) {over(SYMBOL_KEY)})"

    def clip_expr(score: str) -> str:
        return f"sign({score}) * least(abs({score}), {CLIP_DEVIATIONS})"

    scaled_returns = (
        with_market_return(returns, index_levels)
        .selectExpr(
            "*",
            f"{rms_expr('log_return')} AS scale",
            f"{rms_expr('market_return')} AS market_scale",
        )
        .selectExpr(
            *BAR_KEY,
            "scale",
            f"{clip_expr('if(scale > 0, log_return / scale, 0D)')} AS own",
            f"{clip_expr('try_divide(market_return, market_scale)')} AS market",
        )
    )
    series_ddl = "symbol STRING, scale DOUBLE, date ARRAY<DATE>, filtered ARRAY<DOUBLE>, smoothed ARRAY<DOUBLE>"
    schema = ", ".join(
        [series_ddl, "converged BOOLEAN", *(f"{name} DOUBLE" for name in _PARAMETERS)]
    )
    status = f"""CASE WHEN scale = 0 THEN 'never_moves' WHEN size(date) < {min_returns} THEN 'short_history'
                      WHEN converged THEN 'ok' ELSE 'not_converged' END"""
    output_exprs = {
        "state": "if(smoothed > 0.5, 'stress', 'calm')",
        "stress_probability": "smoothed",
        "filtered_probability": "filtered",
        "calm_vol": f"scale * {annualized_volatility('calm_variance')}",
        "stress_vol": f"scale * {annualized_volatility('stress_variance')}",
        "calm_to_stress": "calm_to_stress",
        "stress_to_calm": "stress_to_calm",
    }
    return (
        map_batches(
            collect_arrays_by_key(
                scaled_returns, ["symbol", "scale"], ["date", "own", "market"]
            ),
            _fit_batch,
            schema,
        )
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "symbol",
            "scale",
            "status",
            *_PARAMETERS,
            "inline(arrays_zip(date, filtered, smoothed))",
        )
        .selectExpr(
            *BAR_KEY,
            "status",
            *(
                f"if(scale > 0, {expr}, NULL) AS {name}"
                for name, expr in output_exprs.items()
            ),
        )
    )
