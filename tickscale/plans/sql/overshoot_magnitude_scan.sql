WITH path AS (FROM tick_path)
SELECT instrument, scale, seq, ts, direction, prev_ext, ext, max_os, ext_dist FROM ($magnitude_rule)
