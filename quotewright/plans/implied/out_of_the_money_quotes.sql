-- Puts below the spot and calls from it upward that have a plausible volatility.
-- uses: clean_options
SELECT * FROM clean_options
WHERE expiry > date AND moneyness > 0 AND implied_vol BETWEEN 0.01 AND 5 AND cp = if(moneyness < 1, 'P', 'C')
