WITH states AS (
    FROM overshoot_feed_decode QUALIFY seq = max(seq) OVER (PARTITION BY instrument, scale)
)
SELECT instrument,
       count(*) FILTER (direction = 1)::INT AS up_scales,
       count(*) FILTER (direction = -1)::INT AS down_scales,
       max(scale) FILTER (direction = 1) AS largest_up,
       max(scale) FILTER (direction = -1) AS largest_down,
       count(*) FILTER ((price - prev_ext) * direction <= 0)::INT AS stale_scales,
       max(log_time) AS updated_at
FROM states
GROUP BY instrument
