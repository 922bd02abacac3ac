-- Every underlying on every session that the raw quotes span.
-- uses: nyse_sessions
SELECT underlying, date
FROM (SELECT underlying, min(min(date)) OVER () AS lo, max(max(date)) OVER () AS hi FROM raw_options GROUP BY 1)
JOIN nyse_sessions ON date BETWEEN lo AND hi
