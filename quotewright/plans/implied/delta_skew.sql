-- uses: option_greeks, atm_term_structure
WITH wings AS (
    SELECT * FROM option_greeks WHERE abs(delta) BETWEEN 0.1 AND 0.4
    QUALIFY row_number() OVER (PARTITION BY underlying, date, expiry, cp ORDER BY abs(abs(delta) - 0.25), strike) = 1
)
SELECT underlying, date, expiry, c.strike AS call_strike, p.strike AS put_strike, c.implied_vol AS call_iv,
       p.implied_vol AS put_iv, call_iv - put_iv AS risk_reversal, (call_iv + put_iv) / 2 - atm_iv AS butterfly
FROM wings c JOIN wings p USING (underlying, date, expiry) JOIN atm_term_structure USING (underlying, date, expiry)
WHERE c.cp = 'C' AND p.cp = 'P'
