-- uses: winning_quotes
WITH steps AS (
    SELECT *, lag(date) OVER (PARTITION BY underlying ORDER BY date) AS prev_date
    FROM (SELECT DISTINCT underlying, date FROM winning_quotes) QUALIFY prev_date IS NOT NULL
), later AS (
    SELECT s.*, expiry, cp, strike, open_interest AS oi FROM steps s JOIN winning_quotes USING (underlying, date)
), earlier AS (
    SELECT s.*, expiry, cp, strike, open_interest AS oi
    FROM steps s JOIN winning_quotes q ON q.underlying = s.underlying AND q.date = s.prev_date
)
SELECT coalesce(a.underlying, b.underlying) AS underlying, coalesce(a.date, b.date) AS date,
       coalesce(a.expiry, b.expiry) AS expiry, coalesce(a.prev_date, b.prev_date) AS prev_date,
       count(*) - count(b.oi) AS n_new, count(*) - count(a.oi) AS n_gone, count(a.oi - b.oi) AS n_held,
       CAST(sum(if(a.oi > b.oi, a.oi - b.oi, 0)) AS BIGINT) AS oi_added,
       CAST(sum(if(a.oi < b.oi, b.oi - a.oi, 0)) AS BIGINT) AS oi_removed
FROM later a FULL JOIN earlier b ON a.underlying = b.underlying AND a.date = b.date AND a.strike = b.strike
    AND a.expiry IS NOT DISTINCT FROM b.expiry AND a.cp IS NOT DISTINCT FROM b.cp
GROUP BY ALL
