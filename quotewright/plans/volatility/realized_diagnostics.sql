-- uses: adjusted_log_returns
SELECT symbol, month, count(*) AS n_returns, sqrt(252 * avg(r * r)) AS realized_vol,
       if(sum(r * r) > 0, greatest(0, 1 - pi() / 2 * sum(abs(r) * abs(earlier)) / sum(r * r)), NULL) AS jump_share,
       sum(if(r < 0, r * r, 0)) / nullif(sum(r * r), 0) AS downside_share,
       sqrt(count(*)) * sum(r ** 3) / nullif(sum(r * r), 0) ** 1.5 AS realized_skew,
       count(*) * sum(r ** 4) / nullif(sum(r * r), 0) ** 2 AS realized_kurtosis
FROM (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, log_return AS r,
           lag(log_return, 1, 0) OVER (PARTITION BY symbol, month ORDER BY date) AS earlier
    FROM adjusted_log_returns
)
GROUP BY symbol, month
