-- uses: pulled_bars
SELECT pull_id, symbol, status, len(bars) AS n_lines,
       if(status = 'missing_columns', array_to_string(absent, ','), NULL) AS missing,
       if(status = 'ok', list_position(names, 'adj_close') IS NULL, NULL) AS adj_from_close,
       if(status = 'ok', coalesce(n, 0), NULL) AS n_in_window,
       if(status = 'ok', coalesce(n_null, 0), NULL) AS n_null_prices, is_current
FROM judged_pulls LEFT JOIN (
    SELECT pull_id, count(*) AS n, count(*) - count(open + high + low + close) AS n_null FROM pulled_bars GROUP BY 1
) USING (pull_id)
