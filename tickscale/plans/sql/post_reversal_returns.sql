WITH prices AS (
    SELECT instrument, ts, arg_max(price, seq) AS later,
           max(ts) OVER (PARTITION BY instrument) AS last_ts
    FROM ticks_clean
    GROUP BY instrument, ts
), probes AS (
    SELECT *, ts + to_seconds(horizon_seconds) AS due
    FROM tracked_ticks, (VALUES (60), (600), (3600)) h(horizon_seconds)
    WHERE is_turn
), returns AS (
    SELECT scale, horizon_seconds, 100 * direction * (later - price) / price AS change
    FROM probes e ASOF JOIN prices p ON p.instrument = e.instrument AND p.ts <= e.due
    WHERE due <= last_ts
)
SELECT scale, horizon_seconds, count(*) AS samples, count(*) FILTER (change > 0) AS gains,
       count(*) FILTER (change < 0) AS losses, avg(change) AS mean_return_pct
FROM returns
GROUP BY scale, horizon_seconds
