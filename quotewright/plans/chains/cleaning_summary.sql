-- uses: expected_snapshots, winning_quotes
SELECT underlying, date, if(initial IS NULL, 'empty_raw', 'ok') AS status, initial, by_bid_le_zero, by_ask_le_zero,
       by_bid_gt_ask, by_zero_vol_oi, by_unknown_liquidity, kept, kept AS before,
       if(initial IS NULL, NULL, coalesce(n, 0)) AS after, kept - coalesce(n, 0) AS deduped, coalesce(n, 0) AS rows_out
FROM expected_snapshots
LEFT JOIN (
    SELECT underlying, date, count(*) AS initial,
           count(*) FILTER (bid IS NULL OR bid <= 0) AS by_bid_le_zero,
           count(*) FILTER (ask IS NULL OR ask <= 0) AS by_ask_le_zero,
           count(*) FILTER (bid > ask) AS by_bid_gt_ask,
           count(*) FILTER (volume = 0 AND open_interest = 0) AS by_zero_vol_oi,
           count(*) FILTER ((volume = 0 AND open_interest = 0) IS NULL) AS by_unknown_liquidity,
           count(*) FILTER (usable) AS kept
    FROM judged_quotes GROUP BY ALL
) USING (underlying, date)
LEFT JOIN (SELECT underlying, date, count(*) AS n FROM winning_quotes GROUP BY ALL) USING (underlying, date)
