SELECT instrument, scale, seq, ts, mode, x_ext, price FROM classic_ticks
