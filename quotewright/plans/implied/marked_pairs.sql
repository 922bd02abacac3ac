-- The live calls and puts that share a strike, with the difference of their marks.
-- uses: live_quotes
SELECT underlying, date, expiry, strike, c.mark - p.mark AS gap, c.spot, c.rate, c.years
FROM live_quotes c JOIN live_quotes p USING (underlying, date, expiry, strike) WHERE c.cp = 'C' AND p.cp = 'P'
