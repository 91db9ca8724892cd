SELECT instrument, scale, seq, ts, price, if(is_turn, 'reversal', 'overshoot') AS kind, direction,
       row_number() OVER (PARTITION BY instrument, scale ORDER BY seq) AS event_no
FROM classic_ticks
WHERE is_event
