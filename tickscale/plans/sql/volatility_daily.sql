WITH returns AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY instrument, scale ORDER BY seq)) AS change
    FROM classic_ticks
)
SELECT instrument, quote_day, scale, count(*) AS tick_count,
       count(*) FILTER (is_turn) AS reversals,
       scale * sqrt(reversals) AS dc_vol_pct,
       100 * sqrt(coalesce(sum(change * change), 0)) AS realized_vol_pct
FROM returns
GROUP BY instrument, quote_day, scale
