-- uses: clean_bars
SELECT symbol, date, prev_close, close, close / nullif(prev_close, 0) - 1 AS ret,
       EXISTS (FROM stock_splits s WHERE s.symbol = b.symbol AND s.date > prev_date AND s.date <= b.date) AS has_split
FROM (
    SELECT *, lag(close) OVER w AS prev_close, lag(date) OVER w AS prev_date
    FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
) b
WHERE abs(ret) > 0.2 OR (prev_close = 0 AND close <> 0)
