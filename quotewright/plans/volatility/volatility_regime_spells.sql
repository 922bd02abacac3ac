-- uses: rolling_volatility
WITH days AS (
    SELECT *, coalesce(last_value(
        CASE WHEN vol_21 > 1.25 * vol_63 THEN 'high' WHEN vol_21 <= vol_63 THEN 'calm' END IGNORE NULLS
    ) OVER (PARTITION BY symbol ORDER BY date), 'calm') AS regime
    FROM rolling_volatility WHERE vol_63 IS NOT NULL
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY min(date)) AS INT) AS spell_no, regime,
       min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, max(vol_21) AS peak_vol
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
              - row_number() OVER (PARTITION BY symbol, regime ORDER BY date) AS island
    FROM days
)
GROUP BY symbol, regime, island
