-- uses: option_greeks
WITH calls AS (
    SELECT g.*, bid, ask, dense_rank() OVER (PARTITION BY underlying, date ORDER BY expiry) AS expiry_no
    FROM option_greeks g JOIN winning_quotes USING (underlying, date, expiry, cp, strike) WHERE cp = 'C'
)
SELECT underlying, date, a.expiry AS near_expiry, b.expiry AS far_expiry, strike, b.ask - a.bid AS debit,
       b.implied_vol - a.implied_vol AS iv_gap, b.theta - a.theta AS net_theta, b.vega - a.vega AS net_vega
FROM calls a JOIN calls b USING (underlying, date, strike) WHERE b.expiry_no = a.expiry_no + 1
QUALIFY row_number() OVER (PARTITION BY underlying, date, a.expiry ORDER BY abs(strike - a.spot), strike) = 1
