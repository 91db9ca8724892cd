WITH books AS (
    SELECT instrument, seq,
           max(price) FILTER (side = 'bid') AS best_bid,
           min(price) FILTER (side = 'ask') AS best_ask,
           sum(liquidity) FILTER (side = 'bid')::BIGINT AS bid_depth,
           sum(liquidity) FILTER (side = 'ask')::BIGINT AS ask_depth
    FROM book_levels
    GROUP BY instrument, seq
)
SELECT instrument, scale, seq, direction, best_bid, best_ask, bid_depth, ask_depth,
       (bid_depth - ask_depth) / nullif(bid_depth + ask_depth, 0) AS imbalance
FROM tracked_quotes JOIN books USING (instrument, seq)
WHERE is_turn
