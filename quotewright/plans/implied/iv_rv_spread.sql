-- uses: constant_maturity_iv, rolling_volatility
SELECT underlying, c.date, iv_30, vol_21, iv_30 - vol_21 AS spread, if(vol_21 >= 1e-4, iv_30 / vol_21, NULL) AS ratio,
       if(hi - lo >= 1e-6, (iv_30 - lo) / (hi - lo), NULL) AS iv_rank
FROM (
    SELECT underlying, a.date, a.iv_30, min(b.iv_30) AS lo, max(b.iv_30) AS hi
    FROM constant_maturity_iv a JOIN constant_maturity_iv b USING (underlying)
    WHERE b.date BETWEEN a.date - 365 AND a.date GROUP BY ALL
) c
LEFT JOIN rolling_volatility v ON v.symbol = c.underlying AND v.date = c.date
