SELECT exchange, date, CAST(row_number() OVER w AS INT) AS session_no, lag(date) OVER w AS previous_session
FROM (
    SELECT exchange, CAST(unnest(range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT exchange FROM exchange_closures)
) ANTI JOIN exchange_closures USING (exchange, date)
WHERE isodow(date) <= 5
WINDOW w AS (PARTITION BY exchange ORDER BY date)
