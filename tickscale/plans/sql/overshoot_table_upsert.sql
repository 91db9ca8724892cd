SELECT instrument, scale, seq, ts, direction, prev_ext, ext, price
FROM tracked_quotes
QUALIFY seq = max(seq) OVER (PARTITION BY instrument, scale)
