-- uses: implied_forward
WITH pivots AS (
    SELECT underlying, date, expiry, forward, max(p.strike) AS pivot_strike
    FROM implied_forward JOIN marked_pairs p USING (underlying, date, expiry)
    WHERE p.strike <= forward + 1e-6 GROUP BY ALL
), strips AS (
    SELECT underlying, date, expiry, forward, pivot_strike, rate, years, strike, avg(mark) AS price
    FROM pivots JOIN live_quotes USING (underlying, date, expiry)
    WHERE if(cp = 'P', strike <= pivot_strike, strike >= pivot_strike) GROUP BY ALL
)
SELECT underlying, date, expiry, pivot_strike, count(*) AS n_strikes,
       (2 * exp(rate * years) * sum(width * price / strike ** 2) - (forward / pivot_strike - 1) ** 2) / years
           AS implied_variance
FROM (
    SELECT *, list_avg([strike - lag(strike) OVER w, lead(strike) OVER w - strike]) AS width
    FROM strips WINDOW w AS (PARTITION BY underlying, date, expiry ORDER BY strike)
)
GROUP BY underlying, date, expiry, pivot_strike, forward, rate, years HAVING count(*) >= 3
