WITH path AS (
    SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY ts, seq) AS n FROM ticks_clean
), lanes AS ($fresh_lanes
), restated AS (
    FROM ($tracker_rule) WHERE is_seed OR is_turn
)
SELECT instrument, scale, seq,
       CASE WHEN r.direction IS NULL THEN 'removed' WHEN o.direction IS NULL THEN 'added'
            ELSE 'changed' END AS change_kind,
       o.direction AS old_direction, o.prev_ext AS old_prev_ext,
       r.direction AS new_direction, r.prev_ext AS new_prev_ext
FROM dchange_events o FULL JOIN restated r USING (instrument, scale, seq)
WHERE o.direction IS DISTINCT FROM r.direction OR o.prev_ext <> r.prev_ext
