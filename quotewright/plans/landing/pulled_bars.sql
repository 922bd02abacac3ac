-- The typed lines of every readable pull that lie in its window.
-- uses: judged_pulls
SELECT pull_id, pulled_at, is_current, symbol, CAST(line AS INT) AS line, date,
       numbers[list_position(names, 'open')] AS open, numbers[list_position(names, 'high')] AS high,
       numbers[list_position(names, 'low')] AS low, numbers[list_position(names, 'close')] AS close,
       numbers[coalesce(list_position(names, 'adj_close'), list_position(names, 'close'))] AS adj_close,
       [if(n = floor(n), TRY_CAST(n AS BIGINT), NULL) FOR n IN numbers][list_position(names, 'volume')] AS volume
FROM (
    SELECT *, CAST(bar.ts AS DATE) AS date,
           [if(regexp_full_match(c, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(c AS DOUBLE)),
               TRY_CAST(c AS DOUBLE), NULL) FOR c IN bar.cells] AS numbers
    FROM (SELECT * EXCLUDE (bars), unnest(bars) AS bar, generate_subscripts(bars, 1) AS line FROM judged_pulls)
)
WHERE status = 'ok' AND date BETWEEN window_start AND window_end
