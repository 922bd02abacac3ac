-- The unexpired calls and puts with a positive strike, with their time to expiry, rate and mark.
-- uses: quotes_with_spot, known_rates
SELECT q.*, (expiry - date) / 365 AS years, coalesce(rate, 0) AS rate, (bid + ask) / 2 AS mark
FROM quotes_with_spot q ASOF LEFT JOIN known_rates ON date >= rate_date
WHERE cp IN ('C', 'P') AND expiry > date AND strike > 0
