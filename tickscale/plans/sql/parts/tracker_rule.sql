-- The tracker over `path` (instrument, n, seq, ts, price), from the states in `lanes`.
WITH RECURSIVE walk AS (
    SELECT instrument, scale, 0::BIGINT AS n, direction, prev_ext, ext,
           false AS is_seed, false AS is_turn, NULL::DOUBLE AS os, NULL::DOUBLE AS e_dist
    FROM lanes
    UNION ALL
    SELECT instrument, scale, n,
           CASE WHEN ext IS NULL THEN 1 WHEN turns THEN -direction ELSE direction END,
           CASE WHEN ext IS NULL THEN x * 0.99::DOUBLE WHEN turns THEN ext ELSE prev_ext END,
           CASE WHEN ext IS NULL OR turns OR (x - ext) * direction >= 1e-8 THEN x ELSE ext END,
           ext IS NULL, coalesce(turns, false), reach, setback
    FROM (
        SELECT w.instrument, w.scale, p.n, w.direction, w.prev_ext, w.ext, p.price AS x,
               100 * (x - w.prev_ext) / w.prev_ext / w.scale AS reach,
               100 * (x - w.ext) / w.ext / w.scale AS setback,
               reach * setback < 0 AND abs(setback) > 1 AS turns
        FROM walk w JOIN path p ON p.instrument = w.instrument AND p.n = w.n + 1
    )
)
SELECT * FROM walk JOIN path USING (instrument, n)
