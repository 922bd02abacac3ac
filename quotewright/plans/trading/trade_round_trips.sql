-- Every single contract bought or sold gets a row, and the n-th purchase meets the n-th sale.
-- uses: distinct_trades
WITH units AS (
    SELECT book_id, underlying, expiry, cp, strike, quantity > 0 AS is_buy, {'at': traded_at, 'id': trade_id} AS trade,
           row_number() OVER (
               PARTITION BY book_id, underlying, expiry, cp, strike, quantity > 0 ORDER BY traded_at, trade_id) AS nth
    FROM distinct_trades, range(abs(quantity))
), matched AS (
    SELECT opener, closer, count(*) AS n
    FROM (
        SELECT min(trade).id AS opener, if(count(*) = 2, max(trade).id, NULL) AS closer
        FROM units GROUP BY book_id, underlying, expiry, cp, strike, nth
    )
    GROUP BY ALL
)
SELECT opener AS open_trade_id, closer AS close_trade_id, o.book_id, o.strategy, sign(o.quantity) * n AS quantity,
       CAST(c.date - o.date AS INT) AS days_held,
       if(closer IS NULL, NULL, n_splits > 0) AS spans_split,
       if(isfinite(o.fee), o.fee * n / abs(o.quantity), 0)
           + if(isfinite(c.fee), c.fee * n / abs(c.quantity), 0) AS fees,
       if(NOT spans_split AND isfinite(c.price - o.price),
          100 * n * sign(o.quantity) * (c.price - o.price) - fees, NULL) AS pnl
FROM matched JOIN distinct_trades o ON o.trade_id = opener LEFT JOIN distinct_trades c ON c.trade_id = closer,
LATERAL (
    SELECT count(*) AS n_splits FROM stock_splits s
    WHERE s.symbol = o.underlying AND s.date > o.date AND s.date <= c.date
)
