-- uses: bar_validation_status
SELECT s.symbol, n.date, b.date IS NOT NULL AS has_bar, open, high, low, close, adj_close, volume
FROM bar_validation_status s
JOIN nyse_sessions n ON n.date BETWEEN first_date AND last_date
LEFT JOIN finite_bars b ON b.symbol = s.symbol AND b.date = n.date
WHERE duplicate_dates = 0
