-- uses: winning_quotes
SELECT underlying, date, 'expiry' AS scope, expiry, CAST(NULL AS VARCHAR) AS cp, count(*) AS n_rows,
       CAST(row_number() OVER (PARTITION BY underlying, date ORDER BY count(*) DESC, expiry) AS INT) AS expiry_rank
FROM winning_quotes WHERE expiry IS NOT NULL GROUP BY underlying, date, expiry
UNION ALL
SELECT underlying, date, 'cp', NULL, cp, count(*), NULL FROM winning_quotes WHERE cp IS NOT NULL GROUP BY ALL
UNION ALL
SELECT underlying, date, 'total', NULL, NULL, count(*), NULL FROM winning_quotes GROUP BY ALL
