-- Each return beside that of every index that closed on both of its dates.
-- uses: adjusted_log_returns, index_closes
SELECT r.*, a.series, ln(a.close / b.close) AS x, log_return AS y
FROM adjusted_log_returns r
JOIN index_closes a ON a.date = r.date
JOIN index_closes b ON b.date = r.prev_date AND b.series = a.series
