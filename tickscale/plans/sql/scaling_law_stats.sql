SELECT instrument, scale, count(confirm_seq) AS legs,
       avg(move_pct) AS mean_move_pct,
       avg(overshoot_pct) AS mean_overshoot_pct,
       avg(overshoot_pct) / scale AS overshoot_ratio,
       avg(dc_ticks + overshoot_ticks) AS mean_ticks,
       avg(dc_micros + overshoot_micros) / 1e6 AS mean_seconds
FROM (SELECT DISTINCT instrument, scale FROM classic_dc_scan)
LEFT JOIN classic_trend_legs USING (instrument, scale)
GROUP BY instrument, scale
