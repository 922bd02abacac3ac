-- Raw bars with NaN and the infinities as null.
SELECT ingest_seq, symbol, date,
       if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close, volume
FROM raw_bars
