WITH magnitude AS (
    SELECT instrument, scale, seq,
           direction <> lag(direction) OVER (PARTITION BY instrument, scale ORDER BY seq) AS is_turn
    FROM overshoot_magnitude_scan
)
SELECT instrument, scale, count(*) AS tick_count,
       count(*) FILTER (t.is_turn) AS tracker_reversals,
       count(*) FILTER (c.is_turn) AS classic_reversals,
       count(*) FILTER (m.is_turn) AS magnitude_reversals,
       count(*) FILTER (t.direction = c.direction) AS agreeing_ticks,
       count(*) FILTER (t.is_turn AND c.is_turn AND t.direction = c.direction) AS shared_reversals
FROM tracked_ticks t
JOIN classic_ticks c USING (instrument, scale, seq)
JOIN magnitude m USING (instrument, scale, seq)
GROUP BY instrument, scale
