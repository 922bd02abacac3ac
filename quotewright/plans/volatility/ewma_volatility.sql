-- uses: adjusted_log_returns
SELECT symbol, date, sqrt(252 * v) AS ewma_vol,
       log_return / sqrt(nullif(lag(v) OVER (PARTITION BY symbol ORDER BY date), 0)) AS shock
FROM (
    SELECT *, list_reduce(list(log_return * log_return) OVER (PARTITION BY symbol ORDER BY date),
                          lambda v, square: 0.94 * v + 0.06 * square) AS v
    FROM adjusted_log_returns
)
