-- uses: pulled_bars
SELECT symbol, date, open, high, low, close, adj_close, volume, pull_id,
       count(*) OVER day AS n_pulls, count(DISTINCT close) OVER day > 1 AS revised
FROM (SELECT * FROM pulled_bars QUALIFY line = max(line) OVER (PARTITION BY pull_id, date))
WINDOW day AS (PARTITION BY symbol, date)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY pulled_at DESC, pull_id DESC) = 1
