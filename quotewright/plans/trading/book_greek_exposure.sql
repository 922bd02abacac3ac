-- uses: daily_positions, option_greeks
WITH net AS (
    SELECT book_id, underlying, date, session_no, count(*) AS n_positions, count(*) - count(delta) AS n_unpriced,
           coalesce(sum(100 * quantity * delta), 0) AS net_delta, coalesce(sum(100 * quantity * gamma), 0) AS net_gamma,
           coalesce(sum(100 * quantity * vega), 0) AS net_vega, coalesce(sum(100 * quantity * theta), 0) AS net_theta
    FROM daily_positions
    JOIN nyse_sessions USING (date)
    LEFT JOIN option_greeks USING (underlying, date, expiry, cp, strike)
    GROUP BY ALL
)
SELECT a.* EXCLUDE (session_no), -a.net_delta AS hedge_shares, coalesce(b.net_delta, 0) - a.net_delta AS rehedge_shares
FROM net a LEFT JOIN net b ON b.book_id = a.book_id AND b.underlying = a.underlying AND b.session_no = a.session_no - 1
