SELECT series_key, seq, scale, direction, prev_ext
FROM stream_quotes_to_overshoot
QUALIFY direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY series_key ORDER BY seq)
