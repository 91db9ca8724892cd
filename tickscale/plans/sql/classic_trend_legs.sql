WITH events AS (
    SELECT e.*, c.n, c.prev_ext_n,
           row_number() OVER (PARTITION BY instrument, scale ORDER BY seq) AS event_no
    FROM classic_dc_events e JOIN classic_ticks c USING (instrument, scale, seq)
)
SELECT a.instrument, a.scale, a.seq AS confirm_seq, a.ext_seq AS start_seq, b.ext_seq AS end_seq,
       a.direction,
       100 * abs(b.prev_ext - a.prev_ext) / a.prev_ext AS move_pct,
       100 * abs(b.prev_ext - a.price) / a.price AS overshoot_pct,
       a.n - a.prev_ext_n AS dc_ticks,
       b.prev_ext_n - a.n AS overshoot_ticks,
       epoch_us(a.ts) - epoch_us(a.ext_ts) AS dc_micros,
       epoch_us(b.ext_ts) - epoch_us(a.ts) AS overshoot_micros
FROM events a
JOIN events b ON b.instrument = a.instrument AND b.scale = a.scale AND b.event_no = a.event_no + 1
