-- uses: distinct_trades, clean_bars
WITH restated AS (
    SELECT *, (
        SELECT coalesce(product(ratio), 1) FROM (SELECT DISTINCT * FROM stock_splits) s
        WHERE s.symbol = underlying AND isfinite(ratio) AND s.date > t.date AND s.date <= expiry
    ) AS factor
    FROM distinct_trades t WHERE expiry BETWEEN date AND (SELECT max(date) FROM distinct_trades)
), lots AS (
    SELECT book_id, underlying, expiry, cp, strike, factor, sum(quantity) AS held,
           if(bool_and(isfinite(price)), sum(100 * quantity * price), NULL) AS paid,
           sum(if(isfinite(fee), fee, 0)) AS charged,
           CASE WHEN held = 0 THEN 0 WHEN close IS NOT NULL AND factor > 0
                THEN 100 * held * greatest(0, if(cp = 'C', 1, -1) * (close * factor - strike)) END AS worth
    FROM restated LEFT JOIN clean_bars b ON symbol = underlying AND b.date = expiry
    GROUP BY book_id, underlying, expiry, cp, strike, factor, close
)
SELECT book_id, underlying, expiry, cp, strike, CAST(sum(held) AS BIGINT) AS quantity,
       if(count(paid) = count(*), sum(paid), NULL) AS premium, sum(charged) AS fees,
       if(count(worth) = count(*), sum(worth), NULL) AS payout, bool_or(factor <> 1) AS spans_split,
       payout - premium - fees AS pnl
FROM lots GROUP BY book_id, underlying, expiry, cp, strike
