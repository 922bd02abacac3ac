-- uses: parity_residuals, expected_snapshots
WITH verdicts AS (
    SELECT *, CASE WHEN (underlying, date) NOT IN (SELECT (underlying, date) FROM winning_quotes) THEN 'no options'
                   WHEN (underlying, date) NOT IN (SELECT (underlying, date) FROM call_put_pairs)
                   THEN 'no matching call-put pairs' END AS reason
    FROM expected_snapshots
), flags AS (
    SELECT *, count(*) OVER (PARTITION BY underlying, date) AS n,
           row_number() OVER (PARTITION BY underlying, date ORDER BY expiry, strike) AS place
    FROM parity_residuals WHERE flagged QUALIFY place <= 20
)
SELECT underlying, date, CAST(coalesce(place, 0) AS INT) AS flag_no, reason IS NULL AS checked, reason,
       if(reason IS NULL, coalesce(n, 0), NULL) AS n_flags, expiry, strike, residual
FROM verdicts LEFT JOIN flags USING (underlying, date)
