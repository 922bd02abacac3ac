-- Each trade once, with its day.
SELECT DISTINCT ON (trade_id) *, CAST(traded_at AS DATE) AS date FROM option_trades
