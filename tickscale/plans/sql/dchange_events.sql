SELECT instrument, scale, seq, ts, direction, prev_ext,
       lag(direction) OVER series IS NULL AS is_seed
FROM overshoot_scan
WINDOW series AS (PARTITION BY instrument, scale ORDER BY seq)
QUALIFY direction IS DISTINCT FROM lag(direction) OVER series
