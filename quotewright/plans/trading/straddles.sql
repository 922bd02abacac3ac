-- The call and the put at each at-the-money strike, where both are quoted.
-- uses: atm_term_structure
SELECT underlying, date, expiry, atm_strike, sum(ask) AS cost, sum(bid) AS credit
FROM atm_term_structure JOIN live_quotes USING (underlying, date, expiry)
WHERE strike = atm_strike GROUP BY ALL HAVING count(*) = 2
