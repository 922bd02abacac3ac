-- uses: extreme_returns
SELECT symbol, count(*) AS n_rows, count(*) FILTER (gap > 1) AS n_holes,
       coalesce(array_to_string((list(date || ':' || gap ORDER BY date) FILTER (gap > 1))[1:5], ','), '')
           AS holes_example,
       count(has_split) AS n_extreme_returns,
       coalesce(array_to_string((list(date ORDER BY date) FILTER (has_split IS NOT NULL))[1:6], ','), '')
           AS extreme_dates
FROM (SELECT symbol, date, date - lag(date) OVER (PARTITION BY symbol ORDER BY date) AS gap FROM clean_bars)
LEFT JOIN extreme_returns USING (symbol, date)
GROUP BY symbol
