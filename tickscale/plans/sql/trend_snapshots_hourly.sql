SELECT instrument, scale, time_bucket(INTERVAL 1 HOUR, log_time) + to_hours(ahead) AS as_of,
       seq, log_time, direction, prev_ext, ext, price
FROM overshoot_feed_decode, range(0, 26) r(ahead)
WHERE as_of - INTERVAL 24 HOURS <= log_time AND log_time < as_of
QUALIFY row_number() OVER (PARTITION BY instrument, scale, as_of
                           ORDER BY log_time DESC, seq DESC) = 1
