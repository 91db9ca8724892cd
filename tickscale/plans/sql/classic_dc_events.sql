SELECT c.instrument, c.scale, c.seq, c.ts, c.direction, c.price, c.prev_ext,
       p.seq AS ext_seq, p.ts AS ext_ts
FROM classic_ticks c JOIN tick_path p ON p.instrument = c.instrument AND p.n = c.prev_ext_n
WHERE c.is_turn
