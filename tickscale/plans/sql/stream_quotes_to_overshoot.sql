SELECT series_key, seq, scale, direction, prev_ext, ext, price
FROM tracked_quotes
QUALIFY [direction, prev_ext, ext, price] IS DISTINCT FROM
        lag([direction, prev_ext, ext, price]) OVER (PARTITION BY series_key ORDER BY seq)
