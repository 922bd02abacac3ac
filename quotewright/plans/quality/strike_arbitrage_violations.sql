-- uses: winning_quotes
WITH neighbours AS (
    SELECT *, lag(ask) OVER w AS lower_ask, lead(ask) OVER w AS higher_ask,
           (lead(strike) OVER w - strike) / (lead(strike) OVER w - lag(strike) OVER w) AS weight
    FROM winning_quotes WHERE cp IN ('C', 'P') AND expiry IS NOT NULL
    WINDOW w AS (PARTITION BY underlying, date, expiry, cp ORDER BY strike)
)
SELECT * FROM (
    SELECT underlying, date, expiry, cp, strike, 'vertical' AS kind, bid - if(cp = 'C', lower_ask, higher_ask) AS edge
    FROM neighbours
    UNION ALL
    SELECT underlying, date, expiry, cp, strike, 'butterfly', bid - (weight * lower_ask + (1 - weight) * higher_ask)
    FROM neighbours
)
WHERE edge > 1e-6
