-- uses: nyse_sessions, known_rates
SELECT date, rate, rate_date, CAST(date - rate_date AS INT) AS stale_days
FROM nyse_sessions ASOF LEFT JOIN known_rates ON date >= rate_date
WHERE date BETWEEN (SELECT min(date) FROM bill_rates) AND (SELECT max(date) FROM bill_rates)
