-- Raw quotes with finite numbers, a cleaned side and the verdict of the quote filter.
SELECT *, coalesce(bid > 0 AND ask >= bid AND (volume <> 0 OR open_interest <> 0), false) AS usable
FROM (
    SELECT ingest_seq, underlying, date, expiry, volume, open_interest, received_at,
           upper(regexp_replace(cp, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS cp,
           if(isfinite(strike), strike, NULL) AS strike, if(isfinite(bid), bid, NULL) AS bid,
           if(isfinite(ask), ask, NULL) AS ask, if(isfinite(mid), mid, NULL) AS mid,
           if(isfinite(implied_vol), implied_vol, NULL) AS implied_vol
    FROM raw_options
)
