-- uses: har_models
SELECT symbol, horizon, n_train, intercept, beta_day, beta_week, beta_month, r_squared
FROM har_models WHERE month = DATE '2025-07-01'
