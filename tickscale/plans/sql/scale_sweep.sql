WITH scales AS (SELECT step::INT AS step_no, step / 50 AS scale FROM range(1, 251) r(step)),
     path AS (FROM tick_path),
     lanes AS ($fresh_lanes)
SELECT instrument, step_no, scale, count(*) FILTER (is_turn) AS reversals,
       max(seq) FILTER (is_turn) AS last_reversal_seq
FROM ($tracker_rule) JOIN scales USING (scale)
GROUP BY instrument, step_no, scale
