WITH path AS (
    FROM quote_path
), lanes AS (
    SELECT instrument, scale, saved.direction, saved.prev_ext, saved.ext
    FROM ($fresh_lanes) LEFT JOIN overshoot_latest saved USING (instrument, scale)
)
SELECT instrument, scale, seq, ts, direction, prev_ext, is_seed
FROM ($tracker_rule)
WHERE is_seed OR is_turn
