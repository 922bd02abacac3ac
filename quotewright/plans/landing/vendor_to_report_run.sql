-- uses: ingest_bars, ingest_options
WITH histories AS (
    SELECT symbol, min(date) AS lo, max(date) AS hi, count(session_no + open + high + low + close) AS n_bars
    FROM ingest_bars LEFT JOIN nyse_sessions USING (date)
    GROUP BY symbol HAVING count(*) = count(DISTINCT date)
), accepted AS (
    SELECT * FROM histories WHERE n_bars = (SELECT count(*) FROM nyse_sessions WHERE date BETWEEN lo AND hi)
), snapshots AS (
    SELECT v.underlying, v.date, coalesce(n_bars, 0) AS n_bars, close AS spot
    FROM (SELECT DISTINCT underlying, date FROM vendor_chains JOIN nyse_sessions ON date = trade_date) v
    LEFT JOIN accepted a ON a.symbol = v.underlying
    LEFT JOIN ingest_bars b ON b.symbol = a.symbol AND b.date = v.date
), cleaned AS (
    SELECT * FROM ingest_options JOIN snapshots USING (underlying, date)
    WHERE bid > 0 AND ask >= bid AND (volume <> 0 OR open_interest <> 0) AND strike IS NOT NULL
), pairs AS (
    SELECT underlying, date, strike, c.mid - p.mid AS gap,
           coalesce(c.spot, median(strike) OVER (PARTITION BY underlying, date, expiry)) AS atm
    FROM cleaned c JOIN cleaned p USING (underlying, date, expiry, strike) WHERE c.cp = 'C' AND p.cp = 'P'
)
SELECT underlying, date, if(n_raw IS NULL, 'empty_raw', 'ok') AS status, coalesce(n_raw, 0) AS raw_rows,
       coalesce(n_clean, 0) AS clean_rows, n_bars, spot, mean_moneyness, coalesce(n_flagged, 0) AS n_flags
FROM snapshots
LEFT JOIN (SELECT underlying, date, count(*) AS n_raw FROM ingest_options GROUP BY ALL) USING (underlying, date)
LEFT JOIN (
    SELECT underlying, date, count(*) AS n_clean, avg(strike / nullif(spot, 0)) AS mean_moneyness
    FROM cleaned GROUP BY ALL
) USING (underlying, date)
LEFT JOIN (
    SELECT underlying, date, count(*) AS n_flagged FROM pairs
    WHERE strike / nullif(atm, 0) BETWEEN 0.9 AND 1.1 AND abs(gap - (atm - strike)) > 0.05 GROUP BY ALL
) USING (underlying, date)
