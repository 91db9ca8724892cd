WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY instrument, scale ORDER BY seq)
              - row_number() OVER (PARTITION BY instrument, scale, direction ORDER BY seq) AS run
    FROM overshoot_magnitude_scan
), trends AS (
    SELECT scale, instrument, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS tick_count,
           direction, max(max_os) AS max_os
    FROM runs
    GROUP BY instrument, scale, direction, run
)
SELECT scale,
       row_number() OVER (PARTITION BY scale ORDER BY max_os DESC, instrument, first_seq)::INT
           AS place,
       * EXCLUDE (scale)
FROM trends
QUALIFY place <= 20
