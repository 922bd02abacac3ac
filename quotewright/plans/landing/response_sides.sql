-- Both sides of every distinct response; an unreadable expiry or side is null.
WITH sides AS (
    SELECT response_id, underlying, trade_date, pulled_at,
           if(regexp_full_match(expiry, '\d{4}-\d\d-\d\d') AND expiry > '0001',
              TRY_CAST(expiry AS DATE), NULL) AS expiry,
           unnest(['C', 'P']) AS cp, unnest([coalesce(calls, '[]'), coalesce(puts, '[]')]) AS text
    FROM (SELECT DISTINCT * FROM vendor_chains)
), parsed AS (
    SELECT *, json_extract(doc, '$[*]') AS items
    FROM (SELECT *, CAST(if(json_valid(text), text, 'null') AS JSON) AS doc FROM sides)
), keyed AS (
    SELECT *, flatten([json_keys(item) FOR item IN items]) AS used,
           json_type(doc) = 'ARRAY'
               AND len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items) AS readable
    FROM parsed
)
SELECT response_id, underlying, trade_date, pulled_at, expiry, cp, if(readable, items, NULL) AS records,
       [k FOR k IN ['impliedVolatility', 'implied_volatility', 'impliedVol', 'impliedVols'] IF k IN used][1] AS iv_key,
       [k FOR k IN ['openInterest', 'open_interest'] IF k IN used][1] AS oi_key
FROM keyed
