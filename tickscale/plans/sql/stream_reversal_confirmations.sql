WITH ladder AS (
    SELECT scale, lead(scale) OVER (ORDER BY scale) AS next_scale FROM scales
), events AS (
    SELECT DISTINCT instrument, scale, next_scale, log_time, direction
    FROM dchange_feed_decode JOIN ladder USING (scale)
)
SELECT a.instrument, a.scale, a.direction, a.log_time,
       b.log_time AS confirm_time, b.scale AS confirm_scale
FROM events a
JOIN events b ON b.instrument = a.instrument AND b.direction = a.direction
             AND b.scale = a.next_scale
             AND b.log_time BETWEEN a.log_time AND a.log_time + INTERVAL 60 MINUTES
