-- uses: split_adjust_backward
WITH payments AS (
    SELECT symbol, date, sum(DISTINCT dividend) AS amount
    FROM cash_dividends WHERE date IS NOT NULL AND isfinite(dividend) AND dividend > 0 GROUP BY ALL
), multipliers AS (
    SELECT p.symbol, p.date, 1 - amount / close AS multiplier
    FROM payments p ASOF JOIN clean_bars b ON p.symbol = b.symbol AND p.date > b.date
    WHERE amount < close
), factors AS (
    SELECT b.symbol, b.date, b.adj_close AS vendor, coalesce(product(multiplier), 1) AS dividend_factor
    FROM clean_bars b LEFT JOIN multipliers m ON m.symbol = b.symbol AND m.date > b.date
    GROUP BY ALL
)
SELECT symbol, date, dividend_factor, close * dividend_factor AS total_return_close,
       vendor / nullif(total_return_close, 0) AS vendor_ratio
FROM factors JOIN split_adjust_backward USING (symbol, date)
