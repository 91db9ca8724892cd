-- Each instrument's ticks are walked 13 times: once per halving, and once at the final scale.
WITH RECURSIVE search AS (
    SELECT instrument, 5 * count(DISTINCT quote_day) AS target, count(*) AS tick_count,
           0 AS halvings, 0.02::DOUBLE AS lo, 5::DOUBLE AS hi,
           0::BIGINT AS n, NULL::DOUBLE AS x_ext, 0::BIGINT AS reversals
    FROM tick_path
    GROUP BY instrument
    UNION ALL
    SELECT instrument, target, tick_count, halvings + restarts::INT,
           if(restarts AND counted > target, s, lo), if(restarts AND counted <= target, s, hi),
           if(restarts, 0, n), if(n = 1 OR setback < 0 OR turns, x, x_ext), if(restarts, 0, counted)
    FROM (
        SELECT w.* EXCLUDE (n), p.n, p.price AS x,
               if(w.halvings < 12, (w.lo + w.hi) / 2, w.hi) AS s,
               if(w.reversals % 2 = 0, x - w.x_ext, w.x_ext - x) AS setback,
               p.n > 1 AND 100 * setback / w.x_ext >= s AS turns,
               w.reversals + turns::INT AS counted,
               p.n = w.tick_count AND w.halvings < 12 AS restarts
        FROM search w JOIN tick_path p ON p.instrument = w.instrument AND p.n = w.n + 1
    )
)
SELECT instrument, target, hi AS scale, reversals FROM search WHERE n = tick_count
