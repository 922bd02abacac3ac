-- Every NYSE session from 1950 to 2099, numbered.
SELECT date, row_number() OVER (ORDER BY date) AS session_no
FROM (SELECT CAST(range AS DATE) AS date FROM range(DATE '1950-01-01', DATE '2100-01-01', INTERVAL 1 DAY))
WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM exchange_closures WHERE exchange = 'NYSE')
