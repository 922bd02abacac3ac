-- uses: option_counts
SELECT underlying, date, expiry, CAST(if(n = 1, 1, greatest(1, ceil(30 * (r - 1) / (n - 1)))) AS INT) AS bucket,
       expiry_rank, count(*) AS n_contracts, avg(if(mid IS NULL, 1, 0)) AS missing_share
FROM (
    SELECT underlying, date, expiry, expiry_rank, mid, n_rows AS n,
           row_number() OVER (PARTITION BY underlying, date, expiry ORDER BY strike, q.cp NULLS LAST) AS r
    FROM winning_quotes q JOIN option_counts USING (underlying, date, expiry) WHERE expiry_rank <= 8
)
GROUP BY ALL
