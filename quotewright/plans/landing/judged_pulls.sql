-- Distinct pulls with their normalised header, status and lookback window.
-- uses: nyse_sessions
WITH pulls AS (
    SELECT DISTINCT ON (pull_id) pull_id, symbol, pulled_at, bars, CAST(pulled_at AS DATE) AS day,
           [regexp_replace(lower(regexp_replace(h.name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')),
                           '^(adj|adjusted) close$', 'adj_close') FOR h IN header] AS names
    FROM vendor_bars
), judged AS (
    SELECT *, [c FOR c IN ['open', 'high', 'low', 'close', 'volume'] IF list_position(names, c) IS NULL] AS absent,
           CASE WHEN len(bars) = 0 THEN 'empty' WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
    FROM pulls
)
SELECT *, (SELECT min(date) FROM nyse_sessions WHERE date BETWEEN day - 365 AND day) AS window_start,
       (SELECT max(date) FROM nyse_sessions WHERE date BETWEEN day - 365 AND day) AS window_end,
       status <> 'missing_columns' AND row_number() OVER (
           PARTITION BY symbol ORDER BY status = 'missing_columns', pulled_at DESC, pull_id DESC
       ) = 1 AS is_current
FROM judged
