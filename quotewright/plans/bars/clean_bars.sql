-- uses: bar_validation_status
SELECT symbol, date, open, high, low, close, adj_close, volume
FROM finite_bars JOIN nyse_sessions USING (date) JOIN bar_validation_status USING (symbol)
WHERE status = 'ok'
