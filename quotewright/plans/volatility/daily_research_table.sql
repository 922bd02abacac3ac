-- uses: ewma_volatility, volatility_regime_spells, rolling_index_correlation, iv_rv_spread
SELECT r.symbol, r.date, price, v.vol_21, vol_63, ewma_vol, regime, correlation AS equity_corr,
       i.date AS iv_date, iv_30, spread AS iv_spread,
       (SELECT CAST(min(event_ts) AS DATE) FROM earnings_events e
        WHERE e.symbol = r.symbol AND event_ts >= r.date + INTERVAL 16 HOUR) AS next_earnings
FROM (SELECT * FROM adjusted_log_returns QUALIFY date = max(date) OVER (PARTITION BY symbol)) r
JOIN rolling_volatility v USING (symbol, date)
JOIN ewma_volatility USING (symbol, date)
LEFT JOIN (FROM rolling_index_correlation WHERE series = 'EQUITY') USING (symbol, date)
LEFT JOIN volatility_regime_spells s ON s.symbol = r.symbol AND r.date BETWEEN start_date AND end_date
ASOF LEFT JOIN iv_rv_spread i ON i.underlying = r.symbol AND r.date >= i.date
