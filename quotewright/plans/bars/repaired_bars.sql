-- uses: finite_bars, nyse_sessions
WITH standing AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY symbol, date) AS copies FROM finite_bars)
    JOIN nyse_sessions USING (date)
    WHERE open + high + low + close IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY symbol, date)
), days AS (
    SELECT symbol, date
    FROM (SELECT symbol, min(date) AS lo, max(date) AS hi FROM standing GROUP BY symbol)
    JOIN nyse_sessions ON date BETWEEN lo AND hi
)
SELECT d.symbol, d.date, if(d.date = b.date, open, close) AS open, if(d.date = b.date, high, close) AS high,
       if(d.date = b.date, low, close) AS low, close, adj_close, if(d.date = b.date, volume, NULL) AS volume,
       CASE WHEN d.date <> b.date THEN 'filled' WHEN copies > 1 THEN 'deduplicated' END AS repair,
       if(count(*) OVER reach > 6, count(*) OVER reach - 1, 0) AS sessions_unfilled
FROM days d ASOF JOIN standing b ON d.symbol = b.symbol AND d.date >= b.date
WINDOW reach AS (PARTITION BY b.symbol, b.date)
QUALIFY d.date = b.date OR sessions_unfilled = 0
