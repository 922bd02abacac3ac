-- uses: har_models
SELECT symbol, horizon, date, n_train,
       greatest(0, intercept + beta_day * rv_1 + beta_week * rv_5 + beta_month * rv_22) AS forecast,
       if(horizon = 5, target_5, target_21) AS actual
FROM realized_features JOIN har_models USING (symbol) WHERE month = date_trunc('month', date)
