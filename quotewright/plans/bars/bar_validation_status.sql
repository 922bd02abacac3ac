-- uses: nyse_sessions, finite_bars
WITH spans AS (
    SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS raw_rows,
           count(DISTINCT date) FILTER (copies > 1) AS duplicate_dates,
           count(*) FILTER (session_no IS NULL) AS closed_day_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY symbol, date) AS copies FROM finite_bars)
    LEFT JOIN nyse_sessions USING (date)
    GROUP BY symbol
), priced AS (
    SELECT DISTINCT symbol, date FROM finite_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
), counted AS (
    SELECT s.*, count(n.date) AS n_sessions, count(n.date) - count(p.date) AS incomplete_sessions,
           min(n.date) AS first_session, max(n.date) AS last_session
    FROM spans s
    LEFT JOIN nyse_sessions n ON n.date BETWEEN first_date AND last_date
    LEFT JOIN priced p ON p.symbol = s.symbol AND p.date = n.date
    GROUP BY ALL
)
SELECT symbol, first_date, last_date, raw_rows, n_sessions, duplicate_dates, closed_day_rows, incomplete_sessions,
       CASE WHEN n_sessions = 0 THEN 'no_sessions' WHEN duplicate_dates > 0 THEN 'duplicate_dates'
            WHEN incomplete_sessions > 0 THEN 'missing_prices' ELSE 'ok' END AS status,
       if(status = 'ok', first_session, NULL) AS min_date, if(status = 'ok', last_session, NULL) AS max_date
FROM counted
