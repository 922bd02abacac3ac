-- uses: constant_maturity_iv, adjusted_log_returns
SELECT underlying, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_days,
       avg(implied) AS implied_variance, avg(realized) AS realized_variance, avg(implied) - avg(realized) AS premium,
       avg(if(implied > realized, 1, 0)) AS positive_share
FROM (
    SELECT underlying, c.date, iv_30 ** 2 AS implied,
           252 * list_avg(list(log_return ** 2 ORDER BY r.date)[1:21]) AS realized
    FROM constant_maturity_iv c JOIN adjusted_log_returns r ON r.symbol = c.underlying AND r.date > c.date
    GROUP BY ALL HAVING count(*) >= 21
)
GROUP BY ALL
