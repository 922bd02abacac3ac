-- uses: clean_bars, valid_splits
SELECT *, split_date <> bar_date AS moved, count(*) OVER (PARTITION BY symbol, bar_date) AS n_on_bar,
       row_number() OVER (PARTITION BY symbol, bar_date ORDER BY split_date DESC, ratio DESC) = 1 AS applied
FROM (
    SELECT symbol, s.date AS split_date, ratio, coalesce(min(b.date) FILTER (b.date >= s.date), max(b.date)) AS bar_date
    FROM valid_splits s JOIN clean_bars b USING (symbol)
    GROUP BY ALL
)
