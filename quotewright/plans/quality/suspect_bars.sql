-- uses: clean_bars
WITH bars AS (
    SELECT *, lag(close) OVER w AS earlier, lead(close) OVER w AS later
    FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, 'not_positive' AS fault, open, high, low, close FROM bars
WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL
SELECT symbol, date, 'outside_range', open, high, low, close FROM bars
WHERE open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high
UNION ALL
SELECT symbol, date, 'spike', open, high, low, close FROM bars
WHERE close > 0 AND earlier > 0 AND later > 0
    AND ((close >= 3 * earlier AND close >= 3 * later) OR (3 * close <= earlier AND 3 * close <= later))
