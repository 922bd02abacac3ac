-- Past and future volatility on each day from a symbol's 22nd return on.
-- uses: adjusted_log_returns
SELECT symbol, date, log_return, sqrt(square) AS rv_1, sqrt(avg(square) OVER (w ROWS 4 PRECEDING)) AS rv_5,
       sqrt(avg(square) OVER (w ROWS 21 PRECEDING)) AS rv_22, sqrt(avg(square) OVER w) AS rv_all,
       lead(date, 5) OVER w AS end_5, lead(date, 21) OVER w AS end_21,
       if(end_5 IS NULL, NULL, sqrt(avg(square) OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING))) AS target_5,
       if(end_21 IS NULL, NULL, sqrt(avg(square) OVER (w ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING))) AS target_21
FROM (SELECT *, 252 * log_return * log_return AS square FROM adjusted_log_returns)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY return_no >= 22
