-- uses: har_walk_forward, ewma_volatility
SELECT symbol, horizon, model, count(*) AS n_forecasts, sqrt(avg((guess - actual) ** 2)) AS rmse,
       avg(guess - actual) AS bias
FROM (
    SELECT symbol, horizon, actual, unnest(['har', 'ewma', 'trailing']) AS model,
           unnest([forecast, ewma_vol, rv_22]) AS guess
    FROM har_walk_forward JOIN ewma_volatility USING (symbol, date) JOIN realized_features USING (symbol, date)
)
WHERE actual IS NOT NULL
GROUP BY GROUPING SETS ((symbol, horizon, model), (horizon, model))
