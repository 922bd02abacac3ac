-- uses: adjusted_log_returns
WITH days AS (
    SELECT symbol, kind, event_id, k, log_return
    FROM (
        SELECT symbol, kind, event_id, return_no AS day_zero, unnest(range(-5, 6)) AS k
        FROM macro_events JOIN adjusted_log_returns
            ON event_ts >= prev_date + INTERVAL 16 HOUR AND event_ts < date + INTERVAL 16 HOUR
    ) JOIN adjusted_log_returns USING (symbol)
    WHERE return_no = day_zero + k QUALIFY count(*) OVER (PARTITION BY symbol, event_id) = 11
)
SELECT symbol, kind, count(DISTINCT event_id) AS n_events, sqrt(252 * avg(log_return ** 2) FILTER (k < 0)) AS pre_vol,
       sqrt(252 * avg(log_return ** 2) FILTER (k = 0)) AS event_vol,
       sqrt(252 * avg(log_return ** 2) FILTER (k > 0)) AS post_vol,
       if(pre_vol >= 1e-4, event_vol / pre_vol, NULL) AS vol_ratio
FROM days GROUP BY symbol, kind
