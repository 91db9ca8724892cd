SELECT instrument || '_' || scale AS series_key, seq, scale, direction, prev_ext
FROM overshoot_feed_flips
