-- uses: response_sides
SELECT response_id, cp, underlying, trade_date,
       CASE WHEN expiry IS NULL THEN 'bad_expiry' WHEN records IS NULL THEN 'bad_json'
            WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS status,
       if(status IN ('ok', 'empty'), len(records), NULL) AS n_records,
       if(status = 'ok', iv_key, NULL) AS iv_key, if(status = 'ok', oi_key, NULL) AS oi_key
FROM response_sides
