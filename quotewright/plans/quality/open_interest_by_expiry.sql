-- uses: winning_quotes
SELECT underlying, date, expiry,
       CAST(row_number() OVER (PARTITION BY underlying, date ORDER BY expiry) AS INT) AS expiry_no,
       CAST(sum(open_interest) AS BIGINT) AS open_interest
FROM winning_quotes WHERE expiry IS NOT NULL GROUP BY underlying, date, expiry
