-- uses: finite_bars, nyse_sessions
SELECT symbol, count(*) AS n_returns, max(date) AS last_date,
       sqrt(252 * list_reduce(list(r * r ORDER BY date), lambda v, square: 0.94 * v + 0.06 * square)) AS ewma_vol
FROM (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY date)) AS r
    FROM (
        SELECT symbol, date, arg_max(adj_close, ingest_seq) AS price
        FROM finite_bars JOIN nyse_sessions USING (date) WHERE adj_close > 0 GROUP BY ALL
    )
)
WHERE r IS NOT NULL GROUP BY symbol
