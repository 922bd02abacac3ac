-- uses: atm_term_structure
WITH brackets AS (
    SELECT underlying, date, n, count(*) AS n_expiries, max(atm_iv) FILTER (days = n) AS on_the_day,
           max(days) FILTER (days < n) AS d0, arg_max(atm_iv, days) FILTER (days < n) AS v0,
           min(days) FILTER (days > n) AS d1, arg_min(atm_iv, days) FILTER (days > n) AS v1
    FROM (SELECT *, unnest([30, 60, 90]) AS n FROM atm_term_structure) GROUP BY ALL
)
SELECT underlying, date, n_expiries, max(iv) FILTER (n = 30) AS iv_30, max(iv) FILTER (n = 60) AS iv_60,
       max(iv) FILTER (n = 90) AS iv_90, iv_90 - iv_30 AS term_slope
FROM (
    SELECT *,
           coalesce(on_the_day, sqrt((v0 * v0 * d0 * (d1 - n) + v1 * v1 * d1 * (n - d0)) / (d1 - d0) / n), v0, v1) AS iv
    FROM brackets
)
GROUP BY underlying, date, n_expiries
