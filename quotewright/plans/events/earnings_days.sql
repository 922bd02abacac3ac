-- The return during which each distinct announcement happens.
-- uses: adjusted_log_returns
SELECT DISTINCT event_id, r.*
FROM earnings_events JOIN adjusted_log_returns r USING (symbol)
WHERE event_ts >= prev_date + INTERVAL 16 HOUR AND event_ts < date + INTERVAL 16 HOUR
