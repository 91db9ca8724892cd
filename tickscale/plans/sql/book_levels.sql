WITH sides AS (
    SELECT msg_key AS instrument, seq, ts, unnest(['bid', 'ask']) AS side,
           unnest([bids, asks]) AS entries
    FROM judged_quotes
    WHERE reason IS NULL
), levels AS (
    SELECT instrument, seq, side, generate_subscripts(entries, 1)::INT AS level_no, ts,
           (unnest(entries) ->> '$.price')::DOUBLE AS price,
           (unnest(entries) ->> '$.liquidity')::BIGINT AS liquidity
    FROM sides
)
SELECT *,
       sum(liquidity) OVER (PARTITION BY instrument, seq, side ORDER BY level_no)::BIGINT AS depth
FROM levels
