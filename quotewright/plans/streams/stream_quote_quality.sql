-- uses: judged_quotes
SELECT underlying, CAST(received_at AS DATE) AS received_day, CAST(hour(received_at) AS INT) AS received_hour,
       count(*) AS n_rows, count(*) FILTER (bid IS NULL OR ask IS NULL OR bid <= 0 OR ask <= 0) AS n_no_price,
       count(*) FILTER (bid > ask) AS n_crossed, count(*) FILTER (usable) AS n_usable,
       count(*) FILTER (CAST(received_at AS DATE) > date) AS n_late, n_usable < n_rows / 2 AS alert
FROM judged_quotes GROUP BY 1, 2, 3
