-- The published rates, as fractions.
SELECT date AS rate_date, rate_pct / 100 AS rate FROM bill_rates WHERE isfinite(rate_pct)
