-- Winning quotes with the day's clean close.
-- uses: winning_quotes, clean_bars
SELECT q.*, b.close AS spot, strike / nullif(b.close, 0) AS moneyness
FROM winning_quotes q LEFT JOIN clean_bars b ON b.symbol = q.underlying AND b.date = q.date
