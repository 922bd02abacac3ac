-- uses: finite_bars, nyse_sessions
SELECT symbol, date, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close,
       close, close / prev_close - 1 AS ret
FROM (
    SELECT symbol, date, arg_max(close, ingest_seq) AS close
    FROM finite_bars JOIN nyse_sessions USING (date) WHERE close > 0 GROUP BY ALL
)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY abs(ret) > 0.2
