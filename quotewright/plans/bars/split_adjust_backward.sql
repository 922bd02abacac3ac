-- uses: clean_bars, valid_splits
SELECT symbol, date, factor, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close,
       if(count(b.adj_close) OVER (PARTITION BY symbol) > 0, b.adj_close, b.close / factor) AS adj_close, volume
FROM (
    SELECT b.*, nullif(coalesce(product(ratio), 1), 0) AS factor
    FROM clean_bars b LEFT JOIN valid_splits s ON s.symbol = b.symbol AND s.date > b.date
    GROUP BY ALL
) b
