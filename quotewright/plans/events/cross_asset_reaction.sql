-- uses: adjusted_log_returns, index_closes
WITH assets AS (
    SELECT 'symbol' AS asset_type, symbol AS asset, prev_date, date, log_return AS r FROM adjusted_log_returns
    UNION ALL
    SELECT 'index', series, lag(date) OVER w, date, ln(close / lag(close) OVER w)
    FROM index_closes WINDOW w AS (PARTITION BY series ORDER BY date)
)
SELECT asset_type, asset, kind, count(*) AS n_events, avg(r) AS mean_return, avg(abs(r)) AS magnitude,
       sum(r * r) / nullif(sum(list_sum(squares)), 0) AS speed
FROM (
    SELECT *, list(r * r) OVER (PARTITION BY asset_type, asset ORDER BY date
                                ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS squares
    FROM assets
)
JOIN macro_events ON event_ts >= prev_date + INTERVAL 16 HOUR AND event_ts < date + INTERVAL 16 HOUR
WHERE len(squares) = 5 GROUP BY ALL
