-- uses: winning_quotes, valid_splits
SELECT underlying, date, expiry, cp, strike AS listed_strike, factor, strike / factor AS strike,
       bid / factor AS bid, ask / factor AS ask, mid / factor AS mid,
       volume * factor AS volume, open_interest * factor AS open_interest
FROM (
    SELECT q.*, nullif(coalesce(product(ratio), 1), 0) AS factor
    FROM winning_quotes q LEFT JOIN valid_splits s ON s.symbol = q.underlying AND s.date > q.date
    GROUP BY ALL
)
