WITH counted AS (
    SELECT instrument, seq, count(*) FILTER (NOT is_seed)::INT AS reversals
    FROM dchange_events
    GROUP BY instrument, seq
), neighbours AS (
    SELECT instrument, seq, ts, price,
           lag(price) OVER arrival AS price_before, lead(price) OVER arrival AS price_after,
           coalesce(reversals, 0) AS reversals_on,
           coalesce(lead(reversals) OVER arrival, 0) AS reversals_after
    FROM ticks_clean LEFT JOIN counted USING (instrument, seq)
    WINDOW arrival AS (PARTITION BY instrument ORDER BY seq)
)
FROM neighbours
WHERE (price > 1.01::DOUBLE * price_before AND price > 1.01::DOUBLE * price_after)
   OR (price < 0.99::DOUBLE * price_before AND price < 0.99::DOUBLE * price_after)
