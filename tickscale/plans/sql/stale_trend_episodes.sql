WITH marked AS (
    SELECT *, (price - prev_ext) * direction <= 0 AS is_stale,
           count(*) FILTER (NOT is_stale) OVER series AS episode,
           lead(seq) OVER series IS NULL AS is_last
    FROM overshoot_scan
    WINDOW series AS (PARTITION BY instrument, scale ORDER BY seq)
)
SELECT instrument, scale, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS tick_count,
       direction, max(100 * abs(price - ext) / ext) AS worst_pct, bool_or(is_last) AS is_open
FROM marked
WHERE is_stale
GROUP BY instrument, scale, episode, direction
