-- uses: index_pairs
SELECT symbol, series, date,
       if(min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w, corr(y, x) OVER w, NULL) AS correlation,
       if(min(x) OVER w < max(x) OVER w, regr_slope(y, x) OVER w, NULL) AS beta
FROM index_pairs
WINDOW w AS (PARTITION BY symbol, series ORDER BY date ROWS 62 PRECEDING)
QUALIFY count(*) OVER w = 63
