-- The normal distribution function is taken from its power series.
-- uses: live_quotes
WITH terms AS (
    SELECT *, (ln(spot / strike) + (rate + implied_vol ** 2 / 2) * years) / (implied_vol * sqrt(years)) AS d1,
           d1 - implied_vol * sqrt(years) AS d2, strike * exp(-rate * years) AS discounted,
           exp(-d1 * d1 / 2) / sqrt(2 * pi()) AS density
    FROM live_quotes WHERE spot > 0 AND implied_vol BETWEEN 0.01 AND 5
), odds AS (
    SELECT *, [0.5 - if(cp = 'P', 1, 0) + if(abs(x) > 8.5, sign(x) / 2, x * exp(-x * x / 2) / sqrt(2 * pi())
                   * list_reduce([x * x / n FOR n IN range(241, 1, -2)], lambda s, step: 1 + s * step))
               FOR x IN [d1, d2]] AS n
    FROM terms
)
SELECT underlying, date, expiry, cp, strike, spot, years, rate, implied_vol, mark,
       spot * n[1] - discounted * n[2] AS model_price, n[1] AS delta,
       density / (spot * implied_vol * sqrt(years)) AS gamma, spot * density * sqrt(years) AS vega,
       -spot * density * implied_vol / (2 * sqrt(years)) - rate * discounted * n[2] AS theta,
       years * discounted * n[2] AS rho
FROM odds
