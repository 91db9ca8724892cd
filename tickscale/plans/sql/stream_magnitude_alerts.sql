WITH path AS (FROM quote_path)
SELECT instrument, scale, seq, ts, trend_seq, direction, prev_ext, max_os
FROM ($magnitude_rule)
WHERE max_os >= 3
QUALIFY seq = min(seq) OVER (PARTITION BY instrument, scale, trend_seq)
