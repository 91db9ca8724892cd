SELECT instrument, scale, seq, os, e_dist FROM tracked_ticks
