WITH trades AS (
    SELECT instrument, scale, seq, if(direction = 1, ask, bid) AS opened,
           100 * direction * (lead(opened) OVER series - opened) / opened AS change
    FROM tracked_ticks
    WHERE is_turn
    WINDOW series AS (PARTITION BY instrument, scale ORDER BY seq)
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY instrument, scale ORDER BY seq) AS total
    FROM trades
    WHERE change IS NOT NULL
), falls AS (
    SELECT *, greatest(0, max(total) OVER (PARTITION BY instrument, scale ORDER BY seq))
              - total AS fall
    FROM levels
)
SELECT instrument, scale, count(*) AS trades, count(*) FILTER (change > 0) AS wins,
       sum(greatest(change, 0)) AS gain_pct, sum(greatest(-change, 0)) AS loss_pct,
       max(fall) AS max_drawdown_pct
FROM falls
GROUP BY instrument, scale
