SELECT DISTINCT instrument, scale, log_time, direction, prev_ext FROM dchange_feed_decode
