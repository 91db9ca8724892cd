WITH legs AS (
    SELECT instrument, scale, (log_time AT TIME ZONE 'UTC')::DATE AS log_day,
           100 * abs(prev_ext - lag(prev_ext) OVER series) / lag(prev_ext) OVER series AS size
    FROM kept_events
    WINDOW series AS (PARTITION BY instrument, scale ORDER BY seq)
)
SELECT instrument, scale, log_day, count(*) AS legs, sum(size) AS coastline_pct,
       max(size) AS longest_pct,
       sum(sum(size)) OVER (PARTITION BY instrument, scale ORDER BY log_day)
           AS running_coastline_pct
FROM legs
WHERE size IS NOT NULL
GROUP BY instrument, scale, log_day
