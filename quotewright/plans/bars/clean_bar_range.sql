-- uses: bar_validation_status
WITH due AS (
    SELECT symbol, date, open, high, low, close
    FROM bar_validation_status
    JOIN nyse_sessions ON date BETWEEN DATE '2025-10-18' AND DATE '2025-12-25'
    LEFT JOIN finite_bars USING (symbol, date)
    WHERE duplicate_dates = 0
), lines AS (
    SELECT symbol, place,
           format('{}: {} missing (examples: {}{})', ['open', 'high', 'low', 'close'][place], count(*),
                  array_to_string(list(date ORDER BY date)[:8], ', '), if(count(*) > 8, '...', '')) AS line
    FROM due, range(1, 5) places(place) WHERE [open, high, low, close][place] IS NULL
    GROUP BY symbol, place
), verdicts AS (
    SELECT symbol, string_agg(line, chr(10) ORDER BY place) AS error,
           CASE WHEN duplicate_dates > 0 THEN 'duplicate_dates' WHEN count(line) > 0 THEN 'missing_prices'
                ELSE 'ok' END AS status
    FROM bar_validation_status LEFT JOIN lines USING (symbol)
    GROUP BY symbol, duplicate_dates
)
SELECT v.symbol, status, count(date) AS n_rows, min(date) AS min_date, max(date) AS max_date,
       avg(close) AS mean_close, error
FROM verdicts v LEFT JOIN due ON due.symbol = v.symbol AND status = 'ok'
GROUP BY ALL
