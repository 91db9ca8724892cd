SELECT * FROM overshoot_feed_flips QUALIFY seq = max(seq) OVER (PARTITION BY instrument, scale)
