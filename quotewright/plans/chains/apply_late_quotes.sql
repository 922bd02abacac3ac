-- uses: winning_quotes
WITH on_time AS (
    SELECT * REPLACE (coalesce(open_interest, 0) AS open_interest)
    FROM judged_quotes WHERE usable AND strike IS NOT NULL AND CAST(received_at AS DATE) <= date
    QUALIFY row_number() OVER (
        PARTITION BY underlying, date, expiry, cp, strike ORDER BY coalesce(open_interest, 0) DESC, ingest_seq
    ) = 1
)
SELECT w.underlying, w.date, w.expiry, w.cp, w.strike, if(o.ingest_seq IS NULL, 'inserted', 'updated') AS change,
       w.ingest_seq, w.bid, w.ask, w.open_interest,
       o.bid AS old_bid, o.ask AS old_ask, o.open_interest AS old_open_interest
FROM winning_quotes w
LEFT JOIN on_time o ON o.underlying = w.underlying AND o.date = w.date AND o.strike = w.strike
    AND o.expiry IS NOT DISTINCT FROM w.expiry AND o.cp IS NOT DISTINCT FROM w.cp
WHERE CAST(w.received_at AS DATE) > w.date
