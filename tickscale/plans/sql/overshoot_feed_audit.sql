WITH pairs AS (
    SELECT *, lag(s) OVER (PARTITION BY instrument, scale ORDER BY seq) AS p
    FROM overshoot_feed_decode s
)
SELECT instrument, scale, count(*) AS messages,
       count(*) FILTER (direction = p.direction AND prev_ext = p.prev_ext
                        AND ext = p.ext AND price = p.price) AS unchanged,
       count(*) FILTER (direction <> p.direction) AS flips,
       count(*) FILTER (direction <> p.direction AND prev_ext <> p.ext) AS broken_flips,
       count(*) FILTER (direction = p.direction AND prev_ext <> p.prev_ext) AS lost_flips,
       count(*) FILTER (direction = p.direction AND prev_ext = p.prev_ext
                        AND if(direction = 1, ext < p.ext, ext > p.ext)) AS ext_retreats,
       count(*) FILTER (log_time < p.log_time) AS clock_steps_back
FROM pairs
GROUP BY instrument, scale
