-- uses: judged_quotes, clean_bars
SELECT c.ingest_seq AS call_seq, p.ingest_seq AS put_seq, underlying, date, expiry, strike, spot,
       (c.mid - p.mid) - (spot - strike) AS residual
FROM judged_quotes c
JOIN judged_quotes p USING (underlying, date, expiry, strike)
JOIN (SELECT symbol AS underlying, date, close AS spot FROM clean_bars WHERE close > 0) USING (underlying, date)
WHERE c.usable AND p.usable AND c.cp = 'C' AND p.cp = 'P' AND strike / spot BETWEEN 0.9 AND 1.1 AND abs(residual) > 0.05
    AND p.received_at BETWEEN c.received_at - INTERVAL 10 MINUTE AND c.received_at + INTERVAL 10 MINUTE
