-- uses: clean_bars
SELECT symbol, date, CAST(row_number() OVER w - 1 AS INT) AS return_no, lag(date) OVER w AS prev_date,
       adj_close AS price, ln(adj_close / lag(adj_close) OVER w) AS log_return
FROM clean_bars WHERE adj_close > 0
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY prev_date IS NOT NULL
