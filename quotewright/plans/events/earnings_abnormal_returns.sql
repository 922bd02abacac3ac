-- uses: earnings_days, index_pairs
WITH days AS (
    SELECT event_id, p.return_no - e.return_no AS day_offset, symbol, p.date, x, y
    FROM earnings_days e JOIN index_pairs p USING (symbol) WHERE series = 'EQUITY'
), models AS (
    SELECT event_id, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta
    FROM days WHERE day_offset BETWEEN -130 AND -11 GROUP BY event_id HAVING count(*) >= 60 AND min(x) < max(x)
)
SELECT event_id, day_offset, symbol, date, alpha, beta, y - alpha - beta * x AS abnormal_return,
       sum(y - alpha - beta * x) OVER (PARTITION BY event_id ORDER BY day_offset) AS cumulative_return
FROM days JOIN models USING (event_id) WHERE day_offset BETWEEN -5 AND 5
