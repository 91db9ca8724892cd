-- A scale of the first list runs from the start; any other starts afresh with the second half.
WITH runs AS (
    SELECT q.*, if(2 * seq::HUGEINT <= both_ends, 1, 2) AS run
    FROM quotes_decode q, (SELECT min(seq)::HUGEINT + max(seq) AS both_ends FROM pricing)
), path AS (
    SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY seq) AS n FROM runs WHERE run = 2
), lanes AS (
    FROM ($fresh_lanes) WHERE scale < 0.1::DOUBLE
)
SELECT series_key, seq, run, scale, direction, prev_ext
FROM tracked_quotes JOIN runs USING (instrument, seq)
WHERE (is_seed OR is_turn) AND scale >= 0.1::DOUBLE AND (run = 1 OR scale <= 2)
UNION ALL
SELECT instrument || '_' || scale, seq, run, scale, direction, prev_ext
FROM ($tracker_rule)
WHERE is_seed OR is_turn
