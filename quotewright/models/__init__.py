"""Fitted models: volatility forecasts, regimes and the implied volatility surface."""
