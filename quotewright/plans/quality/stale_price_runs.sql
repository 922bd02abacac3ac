-- uses: clean_bars
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS n_bars, close
FROM (
    SELECT *, session_no - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS island
    FROM clean_bars JOIN nyse_sessions USING (date)
)
GROUP BY symbol, close, island HAVING count(*) >= 5
