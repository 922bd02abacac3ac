-- uses: index_pairs
SELECT symbol, series, max(if(stressed, n, 0)) AS n_stress, max(if(stressed, 0, n)) AS n_calm,
       max(c) FILTER (stressed) AS stress_corr, max(c) FILTER (NOT stressed) AS calm_corr,
       stress_corr - calm_corr AS corr_change
FROM (
    SELECT symbol, p.series, v.close >= 25 AS stressed, count(*) AS n,
           if(count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS c
    FROM index_pairs p JOIN index_levels v USING (date) WHERE v.series = 'VOL' AND isfinite(v.close) GROUP BY ALL
)
GROUP BY symbol, series
