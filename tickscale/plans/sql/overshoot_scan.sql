SELECT instrument, scale, seq, ts, direction, prev_ext, ext, price FROM tracked_ticks
