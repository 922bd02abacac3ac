-- uses: response_sides, nyse_sessions
WITH readable AS (
    SELECT * FROM response_sides JOIN nyse_sessions ON date = trade_date
    WHERE expiry IS NOT NULL QUALIFY count(records) OVER (PARTITION BY response_id) = 2
), fields AS (
    SELECT *, [record ->> 'strike', record ->> 'bid', record ->> 'ask', record ->> 'volume',
               record ->> oi_key, record ->> iv_key] AS texts
    FROM (SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS place FROM readable)
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY underlying, date)
), numbers AS (
    SELECT *, [if(regexp_full_match(c, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                  AND isfinite(TRY_CAST(c AS DOUBLE)),
                  TRY_CAST(c AS DOUBLE), NULL) FOR c IN texts] AS n
    FROM fields
)
SELECT underlying, date, expiry, cp, n[1] AS strike, n[2] AS bid, n[3] AS ask, list_avg(n[2:3]) AS mid,
       if(n[4] = floor(n[4]), TRY_CAST(n[4] AS BIGINT), NULL) AS volume,
       if(n[5] = floor(n[5]), TRY_CAST(n[5] AS BIGINT), NULL) AS open_interest, n[6] AS implied_vol, response_id
FROM numbers
QUALIFY row_number() OVER (PARTITION BY underlying, date, expiry, cp, n[1] ORDER BY response_id, place) = 1
