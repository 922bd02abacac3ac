-- The regression on all targets known before each month, with the regressors removed one after the other.
-- uses: realized_features
WITH months AS (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month FROM realized_features
    UNION SELECT symbol, DATE '2025-07-01' FROM realized_features
), moments AS (
    SELECT symbol, horizon, month, count(*) AS n_train, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, avg(y) AS my,
           var_pop(a) AS aa, covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(a, y) AS ay, var_pop(b) AS bb,
           covar_pop(b, c) AS bc, covar_pop(b, y) AS b_y, var_pop(c) AS cc, covar_pop(c, y) AS cy, var_pop(y) AS yy
    FROM (
        SELECT symbol, rv_1 AS a, rv_5 AS b, rv_22 AS c, unnest([5, 21]) AS horizon,
               unnest([target_5, target_21]) AS y, unnest([end_5, end_21]) AS known_on
        FROM realized_features
    ) JOIN months USING (symbol)
    WHERE known_on < month GROUP BY ALL HAVING count(*) >= 100
), reduced AS (
    SELECT *, bb - ab * ab / aa AS bb1, bc - ab * ac / aa AS bc1, b_y - ab * ay / aa AS by1,
           cc - ac * ac / aa - bc1 * bc1 / bb1 AS cc2, cy - ac * ay / aa - bc1 * by1 / bb1 AS cy2
    FROM moments
)
SELECT symbol, horizon, month, n_train, cy2 / cc2 AS beta_month, (by1 - bc1 * beta_month) / bb1 AS beta_week,
       (ay - ab * beta_week - ac * beta_month) / aa AS beta_day,
       my - beta_day * ma - beta_week * mb - beta_month * mc AS intercept,
       (beta_day * ay + beta_week * b_y + beta_month * cy) / nullif(yy, 0) AS r_squared
FROM reduced WHERE aa > 1e-12 * ma * ma AND bb1 > 1e-12 * mb * mb AND cc2 > 1e-12 * mc * mc
