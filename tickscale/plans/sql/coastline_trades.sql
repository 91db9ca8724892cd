-- `held` is the stack of open lots, each known by the seq that opened it.
WITH RECURSIVE trades AS (
    SELECT instrument, scale, seq, event_no, -direction AS side, if(direction = 1, bid, ask) AS paid
    FROM intrinsic_time_events JOIN ticks_clean USING (instrument, seq)
), book AS (
    SELECT instrument, scale, event_no, [seq] AS held, side AS held_side, NULL::BIGINT AS closed
    FROM trades
    WHERE event_no = 1
    UNION ALL
    SELECT instrument, scale, event_no, if(closes, array_pop_back(held), list_append(held, seq)),
           if(closes, held_side, side), if(closes, held[-1], NULL)
    FROM (
        SELECT t.*, held, held_side, len(held) > 0 AND held_side <> t.side AS closes
        FROM book b
        JOIN trades t
          ON t.instrument = b.instrument AND t.scale = b.scale AND t.event_no = b.event_no + 1
    )
), booked AS (
    FROM book JOIN trades USING (instrument, scale, event_no)
), last_ticks AS (
    SELECT instrument, arg_max(bid, seq) AS bid, arg_max(ask, seq) AS ask
    FROM ticks_clean GROUP BY instrument
)
SELECT o.instrument, o.scale, o.seq AS open_seq, o.side, len(o.held) AS lots_held,
       o.paid AS entry_price, c.seq AS close_seq,
       coalesce(c.paid, if(o.side = 1, bid, ask)) AS exit_price,
       100 * o.side * (exit_price - entry_price) / entry_price AS return_pct
FROM booked o
JOIN last_ticks USING (instrument)
LEFT JOIN booked c ON c.instrument = o.instrument AND c.scale = o.scale AND c.closed = o.seq
WHERE o.closed IS NULL
