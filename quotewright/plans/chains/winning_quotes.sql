-- The raw row that stands for each contract of each snapshot.
-- uses: judged_quotes
SELECT * REPLACE (coalesce(open_interest, 0) AS open_interest)
FROM judged_quotes WHERE usable AND strike IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY underlying, date, expiry, cp, strike ORDER BY coalesce(open_interest, 0) DESC, ingest_seq
) = 1
