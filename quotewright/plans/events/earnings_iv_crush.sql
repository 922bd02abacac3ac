-- uses: earnings_days, straddles
SELECT event_id, symbol, e.date, a.expiry, a.atm_iv AS iv_before, b.atm_iv AS iv_after,
       b.atm_iv - a.atm_iv AS iv_change, (cost + credit) / 2 / a.spot AS implied_move,
       abs(exp(log_return) - 1) AS realized_move
FROM earnings_days e
JOIN atm_term_structure a ON a.underlying = symbol AND a.date = prev_date AND a.expiry > e.date
LEFT JOIN atm_term_structure b ON b.underlying = symbol AND b.date = e.date AND b.expiry = a.expiry
LEFT JOIN straddles s ON s.underlying = symbol AND s.date = prev_date AND s.expiry = a.expiry
QUALIFY a.expiry = min(a.expiry) OVER (PARTITION BY event_id)
