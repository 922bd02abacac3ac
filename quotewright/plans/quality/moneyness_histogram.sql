-- uses: clean_options
WITH ranges AS (
    SELECT underlying, date, min(moneyness) = max(moneyness) AS single,
           min(moneyness) - if(single, 0.5, 0) AS lo, max(moneyness) + if(single, 0.5, 0) AS hi
    FROM clean_options WHERE moneyness IS NOT NULL GROUP BY underlying, date
), binned AS (
    SELECT underlying, date, if(single, 30, least(59, floor((moneyness - lo) / (hi - lo) * 60))) AS bin, count(*) AS n
    FROM clean_options JOIN ranges USING (underlying, date) WHERE moneyness IS NOT NULL GROUP BY ALL
)
SELECT underlying, date, CAST(bin AS INT) AS bin, lo + (hi - lo) * bin / 60 AS bin_low,
       lo + (hi - lo) * (bin + 1) / 60 AS bin_high, coalesce(n, 0) AS n_contracts
FROM (SELECT *, unnest(range(60)) AS bin FROM ranges) LEFT JOIN binned USING (underlying, date, bin)
