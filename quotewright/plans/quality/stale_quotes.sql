-- uses: quotes_with_spot
SELECT underlying, date, expiry, cp, strike, lag(date) OVER w AS prev_date, bid, ask,
       intrinsic - lag(intrinsic) OVER w AS intrinsic_move
FROM (
    SELECT *, greatest(0, CASE cp WHEN 'C' THEN spot - strike ELSE strike - spot END) AS intrinsic
    FROM quotes_with_spot WHERE cp IN ('C', 'P') AND expiry > date AND strike > 0 AND spot > 0
)
WINDOW w AS (PARTITION BY underlying, expiry, cp, strike ORDER BY date)
QUALIFY bid = lag(bid) OVER w AND ask = lag(ask) OVER w AND abs(intrinsic_move) > ask - bid
