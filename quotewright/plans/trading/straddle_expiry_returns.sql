-- uses: straddles
SELECT a.*, abs(close - atm_strike) AS payoff, payoff / cost - 1 AS long_return, 1 - payoff / credit AS short_return
FROM straddles a JOIN clean_bars b ON b.symbol = a.underlying AND b.date = a.expiry
WHERE NOT EXISTS (FROM stock_splits s WHERE s.symbol = a.underlying AND s.date > a.date AND s.date <= a.expiry)
