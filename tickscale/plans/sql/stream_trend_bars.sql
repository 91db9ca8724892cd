WITH turns AS (
    SELECT instrument, seq,
           count(*) FILTER (direction = 1) AS up, count(*) FILTER (direction = -1) AS down
    FROM tracked_quotes
    WHERE is_turn
    GROUP BY instrument, seq
)
SELECT instrument, time_bucket(INTERVAL 5 MINUTES, ts) AS bar_start, count(*) AS quotes,
       first(price ORDER BY ts, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, seq) AS close_price,
       coalesce(sum(up), 0)::BIGINT AS upturns, coalesce(sum(down), 0)::BIGINT AS downturns
FROM quotes_decode LEFT JOIN turns USING (instrument, seq)
GROUP BY instrument, bar_start
