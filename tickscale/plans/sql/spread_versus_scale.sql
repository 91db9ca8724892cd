SELECT instrument, scale, count(*) AS tick_count,
       count(*) FILTER (100 * (ask - bid) / price >= scale) AS wide_ticks,
       count(*) FILTER (is_turn) AS reversals,
       count(*) FILTER (is_turn AND 100 * (ask - bid) / price >= scale) AS wide_reversals
FROM tracked_ticks
GROUP BY instrument, scale
