WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY instrument, scale) AS leader_events
    FROM classic_dc_events SEMI JOIN currency_pairs USING (instrument)
)
SELECT a.scale, a.instrument AS leader, b.instrument AS follower, a.leader_events,
       count(DISTINCT a.seq) FILTER (a.direction = b.direction) AS followed_same,
       count(DISTINCT a.seq) FILTER (a.direction <> b.direction) AS followed_opposite
FROM events a
JOIN events b ON b.scale = a.scale AND b.instrument <> a.instrument
             AND b.ts BETWEEN a.ts AND a.ts + INTERVAL 60 SECONDS
GROUP BY ALL
