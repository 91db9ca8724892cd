FROM overshoot_feed_decode
WINDOW series AS (PARTITION BY instrument, scale ORDER BY seq)
QUALIFY timezone('UTC', log_time)::DATE = max(timezone('UTC', log_time)::DATE) OVER ()
     OR direction IS DISTINCT FROM lag(direction) OVER series
     OR direction IS DISTINCT FROM lead(direction) OVER series
