"""Feature, forecast and regime queries. Models that take a ``cutoff`` never train on returns after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotewright.jobs.report import write_model_scores
from quotewright.models import clusters, features, garch, har, hidden_states, pooled
from quotewright.operators import volatility
from quotewright.plans.market import MarketData

TRAINING_CUTOFF = date(2025, 6, 30)


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag, term-structure and event features per symbol and day, with forward volatility targets.

    This is the training table for the forecasting models, starting at each symbol's 22nd return. Only the targets
    use future data; ``end_5`` and ``end_21`` record when each target became available.
    """
    market = MarketData(spark, data_dir)
    return features.volatility_features(market.daily_inputs, market.implied)


def har_fit(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit HAR coefficients per symbol and horizon.

    Next-week and next-month volatility are regressed on trailing daily, weekly and monthly volatility. Each fit
    requires at least 100 targets observed by the cutoff.
    """
    return har.fit_har(
        features.realized_features(MarketData(spark, data_dir).returns), cutoff
    )


def har_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate out-of-sample HAR forecasts with monthly walk-forward refits.

    One row per symbol, horizon and day. To avoid look-ahead bias, each month's model is trained only on targets
    whose window ended before the start of that month.
    """
    forecasts = har.har_walk_forward(
        features.realized_features(MarketData(spark, data_dir).returns)
    )
    return forecasts.selectExpr(
        "symbol", "horizon", "date", "n_train", "forecast", "actual"
    )


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate HAR forecasts against two simple baselines.

    Reports RMSE and bias per symbol, horizon and model over the same days; pooled rows have a null symbol. A model
    is only worth maintaining if it outperforms the EWMA and trailing volatility baselines.
    """
    features_df = features.realized_features(
        volatility.with_ewma_volatility(MarketData(spark, data_dir).returns)
    )
    return har.forecast_evaluation(har.har_walk_forward(features_df))


def garch_fit(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit GARCH and GJR parameters per symbol.

    Uses maximum likelihood for symbols with at least 250 returns by the cutoff. GJR lets negative returns raise
    volatility more than positive ones. The optimizer is local, so it may occasionally miss the global optimum.
    """
    return garch.garch_fit(MarketData(spark, data_dir).returns, cutoff)


def garch_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Generate out-of-sample forecasts from each symbol's GARCH and GJR models.

    One row per symbol, model, horizon and day after the cutoff. Parameters stay fixed, while the conditional
    variance is updated with each new return.
    """
    returns = MarketData(spark, data_dir).returns
    return garch.garch_forecast(returns, garch.garch_fit(returns, cutoff), cutoff)


def volatility_model_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast next-week volatility with a model pooled across symbols, and store and log its RMSE and bias.

    One row per symbol and day after the cutoff with an observed target. Pooling lets the model learn from earnings
    and macro dates and cover symbols with too little history for a per-symbol fit.
    """
    market = MarketData(spark, data_dir)
    forecasts = pooled.volatility_forecast(market.daily_inputs, cutoff)
    write_model_scores(
        pooled.evaluate_forecasts(forecasts),
        "volatility_forecast",
        cutoff,
        market.score_lake,
    )
    return forecasts


def volatility_spike_signal(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a volatility spike next week, and store and log the model's ROC AUC.

    A spike is a week with more than 1.5 times the trailing month's volatility. One row per symbol and day after the
    cutoff with an observed label.
    """
    market = MarketData(spark, data_dir)
    signals = pooled.spike_signal(market.daily_inputs, cutoff)
    write_model_scores(
        pooled.evaluate_signals(signals), "spike_signal", cutoff, market.score_lake
    )
    return signals


def volatility_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's volatility and spike probability for the week after its latest observation.

    Runs inference with the two models backtested by ``volatility_model_forecast`` and ``volatility_spike_signal``.
    One row per symbol with at least 22 returns; use ``date`` to identify symbols that no longer trade.
    """
    return pooled.volatility_outlook(MarketData(spark, data_dir).daily_inputs)


def volatility_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-months into four volatility regimes.

    Months with at least 15 returns are clustered by volatility level, jump share and downside share. Regimes are
    numbered in order of increasing volatility and are shared across symbols.
    """
    return clusters.volatility_regime_clusters(
        volatility.realized_diagnostics(MarketData(spark, data_dir).returns)
    )


def hidden_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily stress-state probability and its state transition probabilities.

    One row per return; ``status`` flags short histories, flat series and unconverged fits. States are fitted on the
    full symbol and market history, so they have look-ahead bias and must not be used as a trading signal.
    """
    market = MarketData(spark, data_dir)
    return hidden_states.hidden_regime_model(
        market.returns, market.table("index_levels")
    )
