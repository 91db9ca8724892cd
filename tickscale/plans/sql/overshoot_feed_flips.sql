SELECT instrument, scale, seq, log_time, direction, prev_ext
FROM overshoot_feed_decode
QUALIFY direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY instrument, scale ORDER BY seq)
