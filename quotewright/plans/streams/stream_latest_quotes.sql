-- uses: winning_quotes
SELECT underlying, expiry, cp, strike, date, min(date) OVER w AS first_date,
       bid, ask, open_interest, implied_vol, ingest_seq
FROM winning_quotes WHERE expiry IS NOT NULL AND cp IN ('C', 'P')
WINDOW w AS (PARTITION BY underlying, expiry, cp, strike)
QUALIFY date = max(date) OVER w
