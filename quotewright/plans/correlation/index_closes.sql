-- The index closes from which a return can be taken.
SELECT * FROM index_levels WHERE isfinite(close) AND close > 0
