-- uses: finite_bars
SELECT symbol, date, count(*) AS n_rows,
       count(DISTINCT (open, high, low, close, adj_close, volume)) > 1 AS conflicting, max(ingest_seq) AS last_seq
FROM finite_bars GROUP BY symbol, date HAVING count(*) > 1
