-- uses: marked_pairs
SELECT underlying, date, expiry, strike, strike + exp(rate * years) * gap AS forward,
       rate - ln(if(forward > 0 AND spot > 0, forward / spot, NULL)) / years AS implied_yield
FROM marked_pairs
QUALIFY row_number() OVER (PARTITION BY underlying, date, expiry ORDER BY round(abs(gap), 6), strike) = 1
