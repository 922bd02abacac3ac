-- uses: adjusted_log_returns
WITH held AS (SELECT DISTINCT book_id, underlying FROM option_trades)
SELECT book_id, p.underlying AS symbol_a, q.underlying AS symbol_b, count(b.date) AS n_returns,
       if(count(b.date) >= 20 AND count(DISTINCT a.log_return) FILTER (b.date IS NOT NULL) > 1
          AND min(b.log_return) < max(b.log_return), corr(a.log_return, b.log_return), NULL) AS correlation
FROM held p JOIN held q USING (book_id)
LEFT JOIN adjusted_log_returns a ON a.symbol = p.underlying
LEFT JOIN adjusted_log_returns b ON b.symbol = q.underlying AND b.date = a.date AND b.prev_date = a.prev_date
WHERE p.underlying < q.underlying
GROUP BY ALL
