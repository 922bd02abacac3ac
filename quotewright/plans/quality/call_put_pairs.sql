-- The calls and puts that share a strike and both have a mid.
-- uses: quotes_with_spot
SELECT underlying, date, expiry, strike, c.mid AS call_mid, p.mid AS put_mid,
       coalesce(c.spot, median(strike) OVER (PARTITION BY underlying, date, expiry)) AS atm,
       c.spot IS NOT NULL AS from_spot
FROM quotes_with_spot c JOIN quotes_with_spot p USING (underlying, date, expiry, strike)
WHERE c.cp = 'C' AND p.cp = 'P' AND c.mid IS NOT NULL AND p.mid IS NOT NULL
