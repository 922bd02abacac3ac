-- uses: realized_features, constant_maturity_iv
SELECT f.symbol, f.date, log_return, rv_1, rv_5, rv_22, rv_all, v.close AS vol_index, iv_30, term_slope,
       CAST((SELECT CAST(min(event_ts) AS DATE) FROM earnings_events e
             WHERE e.symbol = f.symbol AND event_ts >= f.date + INTERVAL 16 HOUR) - f.date AS INT) AS days_to_earnings,
       CAST((SELECT CAST(min(event_ts) AS DATE) FROM macro_events
             WHERE event_ts >= f.date + INTERVAL 16 HOUR) - f.date AS INT) AS days_to_macro,
       target_5, end_5, target_21, end_21
FROM realized_features f
ASOF LEFT JOIN (FROM index_levels WHERE series = 'VOL' AND isfinite(close)) v ON f.date >= v.date
LEFT JOIN constant_maturity_iv c ON c.underlying = f.symbol AND c.date = f.date
