-- uses: call_put_pairs
SELECT *, (call_mid - put_mid) - (atm - strike) AS residual, abs(residual) > 0.05 AS flagged
FROM call_put_pairs WHERE strike / nullif(atm, 0) BETWEEN 0.9 AND 1.1
