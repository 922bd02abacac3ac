-- uses: winning_quotes
SELECT q.ingest_seq, q.underlying, q.date,
       CASE WHEN q.bid IS NULL OR q.bid <= 0 THEN 'bid_le_zero' WHEN q.ask IS NULL OR q.ask <= 0 THEN 'ask_le_zero'
            WHEN q.bid > q.ask THEN 'bid_gt_ask' WHEN q.volume = 0 AND q.open_interest = 0 THEN 'zero_vol_oi'
            WHEN NOT q.usable THEN 'unknown_liquidity' WHEN q.strike IS NULL THEN 'null_strike'
            ELSE 'duplicate' END AS reason,
       if(reason = 'duplicate', w.ingest_seq, NULL) AS winner_seq
FROM judged_quotes q
LEFT JOIN winning_quotes w ON q.underlying = w.underlying AND q.date = w.date AND q.strike = w.strike
    AND q.expiry IS NOT DISTINCT FROM w.expiry AND q.cp IS NOT DISTINCT FROM w.cp
WHERE q.ingest_seq IS DISTINCT FROM w.ingest_seq
