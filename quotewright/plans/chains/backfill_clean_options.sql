-- uses: clean_options
SELECT underlying, date, count(strike) AS n_rows, count(moneyness) AS n_with_moneyness,
       'date,expiry,strike,cp,bid,ask,mid,volume,open_interest,implied_vol,moneyness,underlying' AS cols
FROM (
    SELECT underlying, CAST(unnest(range(DATE '2025-11-01', DATE '2025-12-01', INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT underlying FROM raw_options)
)
JOIN nyse_sessions USING (date)
LEFT JOIN clean_options USING (underlying, date)
GROUP BY underlying, date
