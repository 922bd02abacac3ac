-- uses: judged_quotes, finite_bars, clean_bars
WITH profiles(profile, max_return, parity_tolerance, adj_tolerance, lenient) AS (
    VALUES ('strict', 1e-1, 2e-2, 1e-7, false), ('default', 2e-1, 5e-2, 1e-6, false), ('lenient', 5e-1, 5e-1, 1e0, true)
), winners AS (
    FROM judged_quotes, profiles
    WHERE strike IS NOT NULL
      AND (usable OR lenient AND bid > 0 AND ask >= bid AND (volume IS NULL OR open_interest IS NULL))
    QUALIFY row_number() OVER (
        PARTITION BY profile, underlying, date, expiry, cp, strike ORDER BY coalesce(open_interest, 0) DESC, ingest_seq
    ) = 1
), pairs AS (
    SELECT profile, underlying, c.date,
           coalesce(close, median(strike) OVER (PARTITION BY profile, underlying, c.date, expiry)) AS atm,
           abs((c.mid - p.mid) - (atm - strike)) > c.parity_tolerance AS flagged
    FROM winners c JOIN winners p USING (profile, underlying, date, expiry, strike)
    LEFT JOIN clean_bars b ON symbol = underlying AND b.date = c.date
    WHERE c.cp = 'C' AND p.cp = 'P' AND c.mid + p.mid IS NOT NULL
    QUALIFY strike / nullif(atm, 0) BETWEEN 0.9 AND 1.1
), moves AS (
    SELECT symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS before FROM clean_bars
)
SELECT profile, name AS symbol,
       (SELECT count(*) FROM finite_bars
        WHERE symbol = name AND abs(adj_close - close) > adj_tolerance) AS n_adj_mismatches,
       (SELECT count(*) FROM moves
        WHERE symbol = name AND if(before = 0, close <> 0, abs(close / before - 1) > max_return)) AS n_extreme_returns,
       (SELECT count(*) FROM winners w WHERE w.profile = p.profile AND underlying = name) AS n_clean_quotes,
       parity.*
FROM profiles p, (SELECT symbol AS name FROM raw_bars UNION SELECT underlying FROM raw_options), LATERAL (
    SELECT count(*) AS n_pairs, count(*) FILTER (flagged) AS n_flags,
           count(DISTINCT date) FILTER (flagged) AS n_flagged_snapshots
    FROM pairs WHERE pairs.profile = p.profile AND underlying = name
) parity
