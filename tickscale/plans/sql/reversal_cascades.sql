WITH finer AS (
    SELECT e.instrument, e.scale, e.seq, f.direction = e.direction AS agrees, f.log_time AS since
    FROM kept_events e
    JOIN kept_events f
      ON f.instrument = e.instrument AND f.scale < e.scale AND f.log_time <= e.log_time
    QUALIFY row_number() OVER (PARTITION BY e.instrument, e.scale, e.seq, f.scale
                               ORDER BY f.log_time DESC, f.seq DESC) = 1
)
SELECT instrument, scale, seq, log_time, direction,
       count(agrees)::INT AS finer_scales, count(*) FILTER (agrees)::INT AS agreeing,
       epoch_us(log_time) - epoch_us(min(since) FILTER (agrees)) AS lead_micros
FROM kept_events LEFT JOIN finer USING (instrument, scale, seq)
GROUP BY instrument, scale, seq, log_time, direction
