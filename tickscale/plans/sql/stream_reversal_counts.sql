SELECT instrument, time_bucket(INTERVAL 15 MINUTES, log_time) - to_minutes(back) AS window_start,
       count(*) FILTER (direction = 1) AS upturns, count(*) FILTER (direction = -1) AS downturns,
       max(scale) AS largest_scale
FROM distinct_events, range(0, 60, 15) r(back)
GROUP BY instrument, window_start
