WITH points AS (
    UNPIVOT (SELECT * REPLACE (legs::DOUBLE AS legs) FROM scaling_law_stats)
    ON legs, mean_move_pct, mean_overshoot_pct, mean_ticks, mean_seconds INTO NAME law VALUE y
), fits AS (
    SELECT instrument, law, count(*)::INT AS points, max(y) AS top,
           max(y) - min(y) < 1e-9 * max(y) AS is_flat,
           regr_slope(ln(y), ln(scale)) AS slope,
           regr_intercept(ln(y), ln(scale)) AS intercept,
           corr(ln(y), ln(scale)) AS correlation
    FROM points
    WHERE y > 0
    GROUP BY instrument, law
)
SELECT instrument, law, points, if(is_flat, 0, slope) AS exponent,
       if(is_flat, top, exp(intercept)) AS factor, if(is_flat, NULL, correlation ** 2) AS r2
FROM fits
WHERE points >= 3
