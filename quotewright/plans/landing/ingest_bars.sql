-- uses: pulled_bars
SELECT symbol, line, date, open, high, low, close, adj_close, volume FROM pulled_bars WHERE is_current
