-- uses: rolling_volatility
SELECT symbol, window_size, count(*) AS n_values, min(vol) AS min_vol, quantile_cont(vol, 0.25) AS p25,
       median(vol) AS p50, quantile_cont(vol, 0.75) AS p75, max(vol) AS max_vol, arg_max(vol, date) AS latest_vol
FROM (
    SELECT symbol, date, unnest([10, 21, 63, 252]) AS window_size, unnest([vol_10, vol_21, vol_63, vol_252]) AS vol
    FROM rolling_volatility
)
WHERE vol IS NOT NULL GROUP BY symbol, window_size
