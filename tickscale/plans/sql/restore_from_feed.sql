WITH path AS (
    FROM tick_path
), saved AS (
    FROM overshoot_feed_decode QUALIFY seq = max(seq) OVER (PARTITION BY instrument, scale)
), lanes AS (
    SELECT instrument, scale, saved.direction, saved.prev_ext, saved.ext
    FROM ($fresh_lanes) LEFT JOIN saved USING (instrument, scale)
)
SELECT instrument, scale, seq, ts, t.direction, t.prev_ext, is_seed, l.ext IS NOT NULL AS restored
FROM ($tracker_rule) t JOIN lanes l USING (instrument, scale)
WHERE is_seed OR is_turn
