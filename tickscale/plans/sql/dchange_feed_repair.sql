WITH marked AS (
    SELECT *, seq > min(seq) OVER (PARTITION BY instrument, scale, log_time, direction, prev_ext)
              AS is_resent
    FROM dchange_feed_decode
)
SELECT * EXCLUDE (is_resent),
       CASE WHEN is_resent THEN 'resent'
            WHEN direction = lag(direction) OVER remaining THEN 'same_direction'
            ELSE 'kept' END AS status
FROM marked
WINDOW remaining AS (PARTITION BY instrument, scale, is_resent ORDER BY seq)
