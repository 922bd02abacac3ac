-- uses: parity_report, spot_continuity_report
SELECT p.underlying, p.date, if(c.symbol IS NULL, 'no clean bars for this underlying', NULL) AS underlying_error,
       c.n_rows AS n_bars, n_holes, n_extreme_returns, b.close AS spot, count(q.strike) AS total_rows,
       count(DISTINCT q.expiry) AS n_expiries, count(*) FILTER (cp = 'C') AS n_calls,
       count(*) FILTER (cp = 'P') AS n_puts, checked AS parity_checked, reason AS parity_reason, n_flags
FROM parity_report p
LEFT JOIN spot_continuity_report c ON c.symbol = p.underlying
LEFT JOIN clean_bars b ON b.symbol = p.underlying AND b.date = p.date
LEFT JOIN winning_quotes q ON q.underlying = p.underlying AND q.date = p.date
WHERE flag_no <= 1
GROUP BY ALL
