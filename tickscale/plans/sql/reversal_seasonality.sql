SELECT scale, isodow(log_time AT TIME ZONE 'UTC')::INT AS week_day,
       hour(log_time AT TIME ZONE 'UTC')::INT AS day_hour,
       count(*) FILTER (direction = 1) AS upturns, count(*) FILTER (direction = -1) AS downturns,
       count(DISTINCT instrument) AS instruments,
       count(*) / sum(count(*)) OVER (PARTITION BY scale) AS event_share
FROM kept_events
GROUP BY scale, week_day, day_hour
