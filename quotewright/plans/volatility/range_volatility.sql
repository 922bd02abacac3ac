-- uses: clean_bars
SELECT symbol, date, sqrt(252 * avg(ln(high / low) ** 2) OVER w / (4 * ln(2))) AS parkinson_vol,
       sqrt(252 * avg(0.5 * ln(high / low) ** 2 - (2 * ln(2) - 1) * ln(close / open) ** 2) OVER w) AS garman_klass_vol
FROM clean_bars WHERE low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING)
QUALIFY count(*) OVER w = 21
