-- uses: daily_positions, option_greeks
WITH priced AS (FROM option_greeks JOIN nyse_sessions USING (date))
SELECT book_id, b.date, count(*) AS n_positions, sum(100 * quantity * (b.mark - a.mark)) AS pnl,
       sum(100 * quantity * a.delta * (b.spot - a.spot)) AS delta_pnl,
       sum(100 * quantity * a.gamma * (b.spot - a.spot) ** 2 / 2) AS gamma_pnl,
       sum(100 * quantity * a.vega * (b.implied_vol - a.implied_vol)) AS vega_pnl,
       sum(100 * quantity * a.theta * (b.date - a.date) / 365) AS theta_pnl,
       pnl - delta_pnl - gamma_pnl - vega_pnl - theta_pnl AS unexplained
FROM daily_positions
JOIN priced a USING (underlying, date, expiry, cp, strike)
JOIN priced b USING (underlying, expiry, cp, strike)
WHERE b.session_no = a.session_no + 1
GROUP BY book_id, b.date
