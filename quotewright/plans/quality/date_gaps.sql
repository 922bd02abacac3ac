-- uses: nyse_sessions
SELECT *, (SELECT count(*) FROM nyse_sessions WHERE date > date_before AND date < date_after) AS missing_sessions
FROM (
    SELECT symbol, date AS date_after, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS date_before,
           CAST(date - date_before AS INT) AS gap_days
    FROM (SELECT DISTINCT symbol, date FROM raw_bars)
)
WHERE gap_days > 1
