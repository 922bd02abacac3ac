-- uses: live_quotes
SELECT *, (atm_iv ** 2 * days - lag(atm_iv ** 2 * days) OVER w) / (days - lag(days) OVER w) AS forward_variance
FROM (
    SELECT underlying, date, expiry, CAST(expiry - date AS INT) AS days, spot, strike AS atm_strike,
           avg(implied_vol) AS atm_iv
    FROM (
        SELECT * FROM live_quotes WHERE spot > 0 AND implied_vol BETWEEN 0.01 AND 5
        QUALIFY rank() OVER (PARTITION BY underlying, date, expiry ORDER BY abs(strike - spot), strike) = 1
    )
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY underlying, date ORDER BY expiry)
