-- uses: expected_snapshots, winning_quotes
SELECT *, CASE WHEN n_contracts = 0 THEN 'missing'
               WHEN n_contracts < usual_contracts / 2 THEN 'thin' ELSE 'ok' END AS status
FROM (
    SELECT underlying, date, count(strike) AS n_contracts,
           median(nullif(count(strike), 0)) OVER (
               PARTITION BY underlying ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
           ) AS usual_contracts
    FROM expected_snapshots LEFT JOIN winning_quotes USING (underlying, date)
    GROUP BY underlying, date
)
