-- uses: clean_bars, valid_splits
WITH steps AS (
    SELECT symbol, date, lag(date) OVER w AS prev_date,
           lag(close / adj_close) OVER w / (close / adj_close) AS implied_ratio
    FROM clean_bars WHERE adj_close > 0 AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, CASE WHEN reported_ratio IS NULL THEN 'unreported'
               WHEN abs(ln(implied_ratio / reported_ratio)) <= 0.15 THEN 'confirmed'
               WHEN abs(ln(implied_ratio)) <= 0.15 THEN 'not_in_prices' ELSE 'ratio_differs' END AS status
FROM (
    SELECT b.symbol, b.date, implied_ratio, product(ratio) AS reported_ratio
    FROM steps b
    LEFT JOIN valid_splits s ON s.symbol = b.symbol AND s.date > prev_date AND s.date <= b.date AND ratio > 0
    GROUP BY ALL
)
WHERE reported_ratio IS NOT NULL OR abs(ln(implied_ratio)) > 0.15
