-- uses: earnings_days
WITH days AS (
    SELECT event_id, symbol, e.date, r.return_no - e.return_no AS k, r.log_return,
           1 - r.price / max(r.price) FILTER (r.return_no >= e.return_no - 1)
               OVER (PARTITION BY event_id ORDER BY r.date) AS drawdown
    FROM earnings_days e JOIN adjusted_log_returns r USING (symbol) WHERE k BETWEEN -10 AND 10
)
SELECT event_id, symbol, date, sqrt(252 * avg(log_return ** 2) FILTER (k < 0)) AS pre_vol,
       sqrt(252 * avg(log_return ** 2) FILTER (k > 0)) AS post_vol, max(drawdown) AS max_drawdown,
       if(max(drawdown) > 0, first(k ORDER BY drawdown DESC NULLS LAST, k), NULL) AS trough_offset
FROM days GROUP BY event_id, symbol, date HAVING count(*) = 21
