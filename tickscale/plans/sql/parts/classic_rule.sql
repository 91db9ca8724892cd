-- The classic detector and its event clock over `path`; `ext_n` is the tick that set `x_ext`.
WITH RECURSIVE walk AS (
    SELECT instrument, scale, n, 'UP' AS mode, price AS x_ext, n AS ext_n,
           false AS is_turn, false AS is_event, NULL::DOUBLE AS mark
    FROM path, scales
    WHERE n = 1
    UNION ALL
    SELECT instrument, scale, n,
           CASE WHEN NOT turns THEN mode WHEN mode = 'UP' THEN 'DOWN' ELSE 'UP' END,
           if(extends OR turns, x, x_ext), if(extends OR turns, n, ext_n),
           turns, turns OR runs_on, if(turns OR runs_on, x, mark)
    FROM (
        SELECT w.instrument, w.scale, p.n, w.mode, w.x_ext, w.ext_n, w.mark, p.price AS x,
               if(w.mode = 'UP', x < w.x_ext, x > w.x_ext) AS extends,
               100 * if(w.mode = 'UP', x - w.x_ext, w.x_ext - x) / w.x_ext >= w.scale AS turns,
               coalesce(100 * (x - w.mark) * if(w.mode = 'UP', -1, 1) / w.mark >= w.scale, false)
                   AS runs_on
        FROM walk w JOIN path p ON p.instrument = w.instrument AND p.n = w.n + 1
    )
)
SELECT *, if(mode = 'DOWN', 1, -1) AS direction,
       lag(x_ext) OVER series AS prev_ext, lag(ext_n) OVER series AS prev_ext_n
FROM walk JOIN path USING (instrument, n)
WINDOW series AS (PARTITION BY instrument, scale ORDER BY n)
