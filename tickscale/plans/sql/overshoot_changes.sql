SELECT *
FROM overshoot_scan
QUALIFY [direction, prev_ext, ext, price] IS DISTINCT FROM
        lag([direction, prev_ext, ext, price]) OVER (PARTITION BY instrument, scale ORDER BY seq)
