-- uses: finite_bars
WITH compared AS (SELECT *, abs(adj_close - close) AS diff FROM finite_bars)
SELECT symbol, CAST(coalesce(example_no, 0) AS INT) AS example_no, n_compared, n_mismatches,
       date, close, adj_close, diff
FROM (SELECT symbol, count(diff) AS n_compared, count(*) FILTER (diff > 1e-6) AS n_mismatches FROM compared GROUP BY 1)
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date, ingest_seq) AS example_no
    FROM compared WHERE diff > 1e-6 QUALIFY example_no <= 8
) USING (symbol)
