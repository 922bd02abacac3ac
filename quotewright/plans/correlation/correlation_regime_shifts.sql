-- Averages the correlation of every pair outright, which only suits small data.
-- uses: adjusted_log_returns
WITH members AS (
    SELECT month, n_dates, symbol, list(log_return - mean ORDER BY date) AS centred
    FROM (
        SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
               count(DISTINCT date) OVER (PARTITION BY month) AS n_dates,
               avg(log_return) OVER (PARTITION BY month, symbol) AS mean
        FROM adjusted_log_returns
    )
    GROUP BY ALL HAVING count(*) = n_dates AND n_dates >= 10 AND min(log_return) < max(log_return)
)
SELECT *, mean_correlation - lag(mean_correlation) OVER (ORDER BY month) AS change,
       coalesce(abs(change) > 0.1, false) AS is_shift
FROM (
    SELECT month, n_dates, count(DISTINCT a.symbol) + 1 AS n_symbols,
           avg(list_cosine_similarity(a.centred, b.centred)) AS mean_correlation
    FROM members a JOIN members b USING (month, n_dates) WHERE a.symbol < b.symbol GROUP BY ALL
)
