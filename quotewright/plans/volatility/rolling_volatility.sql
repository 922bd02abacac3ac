-- uses: adjusted_log_returns
SELECT symbol, date,
       if(return_no >= 10, stddev_samp(log_return) OVER (w ROWS 9 PRECEDING) * sqrt(252), NULL) AS vol_10,
       if(return_no >= 21, stddev_samp(log_return) OVER (w ROWS 20 PRECEDING) * sqrt(252), NULL) AS vol_21,
       if(return_no >= 63, stddev_samp(log_return) OVER (w ROWS 62 PRECEDING) * sqrt(252), NULL) AS vol_63,
       if(return_no >= 252, stddev_samp(log_return) OVER (w ROWS 251 PRECEDING) * sqrt(252), NULL) AS vol_252
FROM adjusted_log_returns
WINDOW w AS (PARTITION BY symbol ORDER BY date)
