-- The distinct splits that have a date and a finite ratio.
SELECT DISTINCT symbol, date, ratio FROM stock_splits WHERE date IS NOT NULL AND isfinite(ratio)
