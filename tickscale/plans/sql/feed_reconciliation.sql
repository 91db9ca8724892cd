WITH flips AS (
    FROM paired_states
    QUALIFY direction IS DISTINCT FROM
            lag(direction) OVER (PARTITION BY instrument, scale ORDER BY seq)
), from_states AS (
    SELECT instrument, scale, log_time, direction, prev_ext, count(*) AS n FROM flips GROUP BY ALL
), from_events AS (
    SELECT instrument, scale, log_time, direction, prev_ext, count(*) AS n
    FROM paired_events GROUP BY ALL
)
SELECT instrument, scale, log_time, direction, prev_ext,
       coalesce(from_states.n, 0) AS implied, coalesce(from_events.n, 0) AS published,
       if(published < implied, 'lost', 'spurious') AS finding
FROM from_states FULL JOIN from_events USING (instrument, scale, log_time, direction, prev_ext)
WHERE implied <> published
