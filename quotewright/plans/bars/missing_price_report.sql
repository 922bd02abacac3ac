-- uses: align_bars_to_calendar
SELECT symbol, price_column, count(*) AS n_missing,
       array_to_string(list(CAST(date AS VARCHAR) ORDER BY date)[1:8], ', ') AS examples, count(*) > 8 AS truncated
FROM (
    SELECT symbol, date, unnest(['open', 'high', 'low', 'close']) AS price_column,
           unnest([open, high, low, close]) AS price
    FROM align_bars_to_calendar
)
WHERE price IS NULL GROUP BY symbol, price_column
