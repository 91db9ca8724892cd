-- The magnitude tracker over `path`; `trend_seq` is the tick that began the current trend.
WITH RECURSIVE walk AS (
    SELECT instrument, scale, n, 1 AS direction, price * (1 - scale / 100) AS prev_ext,
           price AS ext, 1::DOUBLE AS max_os, 0::DOUBLE AS ext_dist, seq AS trend_seq
    FROM path, scales
    WHERE n = 1
    UNION ALL
    SELECT instrument, scale, n, if(turns, -direction, direction), if(turns, ext, prev_ext),
           if(turns OR extends, x, ext), if(turns, 1, greatest(max_os, abs(reach))),
           if(turns OR extends, 0, abs(setback)), if(turns, seq, trend_seq)
    FROM (
        SELECT w.* EXCLUDE (n), p.n, p.seq, p.price AS x,
               100 * (x - w.prev_ext) / w.prev_ext / w.scale AS reach,
               100 * (x - w.ext) / w.ext / w.scale AS setback,
               reach * setback < 0 AND abs(setback) > 1 AS turns,
               abs(reach) > w.max_os AS extends
        FROM walk w JOIN path p ON p.instrument = w.instrument AND p.n = w.n + 1
    )
)
SELECT * FROM walk JOIN path USING (instrument, n)
