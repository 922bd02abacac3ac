-- uses: distinct_trades, winning_quotes
SELECT book_id, strategy, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_trades,
       CAST(sum(abs(quantity)) AS BIGINT) AS n_contracts, coalesce(sum(fee) FILTER (isfinite(fee)), 0) AS fees,
       count(bid) FILTER (isfinite(price)) AS n_quoted,
       coalesce(sum(100 * quantity * (price - (bid + ask) / 2)) FILTER (isfinite(price)), 0) AS slippage,
       coalesce(sum(100 * abs(quantity) * (ask - bid) / 2) FILTER (isfinite(price)), 0) AS half_spread_cost
FROM distinct_trades LEFT JOIN winning_quotes USING (underlying, date, expiry, cp, strike)
GROUP BY ALL
