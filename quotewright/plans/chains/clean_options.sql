-- uses: quotes_with_spot
SELECT underlying, date, expiry, cp, strike, bid, ask, mid, volume, open_interest, implied_vol, moneyness
FROM quotes_with_spot
