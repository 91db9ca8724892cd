SELECT s.instrument, s.scale, s.seq, s.direction, s.seq = f.seq AS is_flip,
       f.seq AS flip_seq, f.prev_ext AS held_prev_ext
FROM overshoot_feed_decode s
ASOF JOIN overshoot_feed_flips f
  ON f.instrument = s.instrument AND f.scale = s.scale AND f.seq <= s.seq
