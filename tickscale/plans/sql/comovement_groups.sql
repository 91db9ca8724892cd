WITH RECURSIVE scales AS (
    SELECT 0.25::DOUBLE AS scale
), path AS (
    FROM tick_path
), hours AS (
    SELECT instrument, time_bucket(INTERVAL 1 HOUR, ts) AS slot, arg_max(mode, seq) AS mode
    FROM ($classic_rule)
    GROUP BY instrument, slot
), links AS (
    SELECT a.instrument, b.instrument AS other
    FROM hours a JOIN hours b ON a.slot = b.slot AND a.instrument <> b.instrument
    GROUP BY a.instrument, b.instrument
    HAVING count(*) >= 24 AND 4 * count(*) FILTER (a.mode = b.mode) >= 3 * count(*)
), reach AS (
    SELECT instrument, instrument AS reached FROM hours
    UNION
    SELECT r.instrument, l.other FROM reach r JOIN links l ON l.instrument = r.reached
)
SELECT instrument, (SELECT count(*) FROM links l WHERE l.instrument = r.instrument) AS links,
       min(reached) AS group_name, count(*) AS group_size
FROM reach r
GROUP BY instrument
