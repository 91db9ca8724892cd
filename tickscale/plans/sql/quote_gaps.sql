WITH steps AS (
    SELECT instrument, lag(ts) OVER by_time AS gap_start, ts AS gap_end,
           100 * (price - lag(price) OVER by_time) / lag(price) OVER by_time AS jump_pct
    FROM ticks_clean
    WINDOW by_time AS (PARTITION BY instrument ORDER BY ts, seq)
)
SELECT *, (SELECT count(*) FROM scales WHERE scale < abs(jump_pct))::INT AS scales_jumped
FROM steps
WHERE gap_end > gap_start + INTERVAL 1 HOUR
