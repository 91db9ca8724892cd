WITH pauses AS (
    SELECT *, log_time > lag(log_time) OVER (PARTITION BY instrument ORDER BY log_time)
                         + INTERVAL 15 MINUTES AS starts_burst
    FROM distinct_events
), numbered AS (
    SELECT *,
           count(*) FILTER (starts_burst) OVER (PARTITION BY instrument ORDER BY log_time) AS burst
    FROM pauses
)
SELECT instrument, min(log_time) AS first_time, max(log_time) AS last_time, count(*) AS event_count,
       sum(direction)::BIGINT AS net_direction, max(scale) AS largest_scale
FROM numbered
GROUP BY instrument, burst
