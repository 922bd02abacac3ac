-- uses: greeks_pnl_attribution
WITH nights AS (
    SELECT p.*, later.date AS morning
    FROM daily_positions p JOIN nyse_sessions s USING (date)
    JOIN nyse_sessions later ON later.session_no = s.session_no + 1
    WHERE later.date <= least(expiry, (SELECT max(date) FROM distinct_trades))
), moves AS (
    SELECT book_id, morning AS date,
           if(EXISTS (FROM stock_splits s WHERE s.symbol = p.underlying AND s.date > mark_date AND s.date <= q.date),
              NULL, 100 * quantity * ((bid + ask) / 2 - mark)) AS gain
    FROM nights p
    ASOF LEFT JOIN winning_quotes q ON q.underlying = p.underlying AND q.expiry = p.expiry AND q.cp = p.cp
        AND q.strike = p.strike AND morning >= q.date
), equity AS (
    SELECT d.*, d.pnl - coalesce(delta_pnl, 0) AS hedged, sum(d.pnl) OVER (PARTITION BY book_id ORDER BY date) AS level,
           n - coalesce(n_positions, 0) AS unhedged
    FROM (
        SELECT book_id, date, coalesce(sum(gain), 0) AS pnl, count(*) AS n, count(*) - count(gain) AS unmarked
        FROM moves GROUP BY ALL
    ) d
    LEFT JOIN greeks_pnl_attribution USING (book_id, date)
), falls AS (
    SELECT book_id, max(greatest(earlier.level, 0) - later.level) AS max_drawdown
    FROM equity earlier JOIN equity later USING (book_id) WHERE earlier.date <= later.date
    GROUP BY book_id
)
SELECT book_id, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(n) AS BIGINT) AS n_position_days, CAST(sum(unmarked) AS BIGINT) AS n_unmarked,
       CAST(sum(unhedged) AS BIGINT) AS n_unhedged, sum(pnl) AS total_pnl, sum(hedged) AS hedged_pnl,
       stddev_samp(pnl) AS daily_deviation, stddev_samp(hedged) AS hedged_deviation, min(pnl) AS worst_pnl,
       -quantile_cont(pnl, 0.05::DOUBLE) AS value_at_risk, max_drawdown
FROM equity JOIN falls USING (book_id)
GROUP BY book_id, max_drawdown
