-- uses: winning_quotes, finite_bars, nyse_sessions
WITH spots AS (
    SELECT symbol AS underlying, date, arg_max(close, ingest_seq) AS spot
    FROM finite_bars JOIN nyse_sessions USING (date) WHERE close > 0 GROUP BY ALL
), pairs AS (
    SELECT underlying, date, coalesce(spot, median(strike) OVER (PARTITION BY underlying, date, expiry)) AS atm,
           abs((c.mid - p.mid) - (atm - strike)) > 0.05 AS flagged
    FROM winning_quotes c JOIN winning_quotes p USING (underlying, date, expiry, strike)
    LEFT JOIN spots USING (underlying, date)
    WHERE c.cp = 'C' AND p.cp = 'P' AND c.mid + p.mid IS NOT NULL
    QUALIFY strike / nullif(atm, 0) BETWEEN 0.9 AND 1.1
)
SELECT underlying, date, raw_rows, coalesce(n_clean, 0) AS total_rows, spot, mean_strike / spot AS mean_moneyness,
       coalesce(n_compared, 0) AS n_pairs, coalesce(n_flagged, 0) AS n_flags
FROM (SELECT underlying, date, count(*) AS raw_rows FROM raw_options GROUP BY ALL)
LEFT JOIN spots USING (underlying, date)
LEFT JOIN (
    SELECT underlying, date, count(*) AS n_clean, avg(strike) AS mean_strike FROM winning_quotes GROUP BY ALL
) USING (underlying, date)
LEFT JOIN (
    SELECT underlying, date, count(*) AS n_compared, count(*) FILTER (flagged) AS n_flagged FROM pairs GROUP BY ALL
) USING (underlying, date)
