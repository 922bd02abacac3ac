-- Fitted in polynomials that are orthogonal over each expiry's quotes, then multiplied out.
-- uses: out_of_the_money_quotes
WITH linear AS (
    SELECT underlying, date, expiry, implied_vol AS y, avg(ln(moneyness)) OVER w AS m, ln(moneyness) - m AS u
    FROM out_of_the_money_quotes WINDOW w AS (PARTITION BY underlying, date, expiry) QUALIFY count(*) OVER w >= 5
), quadratic AS (
    SELECT *, avg(u * u) OVER w AS s, avg(u * u * u) OVER w / s AS t, u * u - t * u - s AS v
    FROM linear WINDOW w AS (PARTITION BY underlying, date, expiry)
), fitted AS (
    SELECT *, avg(y) OVER w AS a, avg(y * u) OVER w / s AS b, regr_slope(y, v) OVER w AS c
    FROM quadratic WINDOW w AS (PARTITION BY underlying, date, expiry)
)
SELECT underlying, date, expiry, count(*) AS n_quotes, avg(a - b * m + c * (m * m + t * m - s)) AS atm_level,
       avg(b - c * (2 * m + t)) AS slope, avg(c) AS curvature, sqrt(avg((y - a - b * u - c * v) ** 2)) AS rmse
FROM fitted GROUP BY underlying, date, expiry
