WITH patterns AS (
    SELECT instrument, seq, ts, n, max(n) OVER (PARTITION BY instrument) AS last_n,
           string_agg(if(mode = 'DOWN', 'U', 'D'), '' ORDER BY scale DESC) AS pattern,
           count(*) FILTER (mode = 'DOWN')::INT AS up_scales
    FROM classic_ticks
    GROUP BY instrument, seq, ts, n
), changes AS (
    FROM patterns
    QUALIFY pattern IS DISTINCT FROM lag(pattern) OVER (PARTITION BY instrument ORDER BY n)
)
SELECT instrument, seq, ts, pattern, up_scales,
       coalesce(lead(n) OVER (PARTITION BY instrument ORDER BY n), last_n + 1) - n AS ticks_held
FROM changes
