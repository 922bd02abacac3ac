-- uses: out_of_the_money_quotes
SELECT underlying, date,
       CASE WHEN expiry - date <= 7 THEN '1-7' WHEN expiry - date <= 30 THEN '8-30'
            WHEN expiry - date <= 60 THEN '31-60' WHEN expiry - date <= 90 THEN '61-90'
            WHEN expiry - date <= 180 THEN '91-180' WHEN expiry - date <= 365 THEN '181-365' ELSE '366+' END AS tenor,
       CAST(floor(moneyness * 20) AS BIGINT) AS moneyness_bucket,
       count(*) AS n_quotes, avg(implied_vol) AS mean_iv, median(implied_vol) AS median_iv
FROM out_of_the_money_quotes GROUP BY ALL
