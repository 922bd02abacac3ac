-- uses: align_bars_to_calendar
SELECT *, filled_close / nullif(lag(filled_close) OVER w, 0) - 1 AS ret
FROM (
    SELECT symbol, date, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS filled_close,
           close IS NULL AS was_filled
    FROM align_bars_to_calendar
)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY lag(filled_close) OVER w IS NOT NULL
