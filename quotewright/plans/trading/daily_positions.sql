-- uses: distinct_trades, winning_quotes, nyse_sessions
SELECT p.*, (bid + ask) / 2 AS mark, q.date AS mark_date, 100 * quantity * mark AS market_value
FROM (
    SELECT book_id, underlying, expiry, cp, strike, s.date, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM distinct_trades t JOIN nyse_sessions s ON s.date BETWEEN t.date AND expiry
    WHERE s.date <= (SELECT max(date) FROM distinct_trades)
    GROUP BY ALL HAVING sum(quantity) <> 0
) p
ASOF LEFT JOIN winning_quotes q ON q.underlying = p.underlying AND q.expiry = p.expiry AND q.cp = p.cp
    AND q.strike = p.strike AND p.date >= q.date
