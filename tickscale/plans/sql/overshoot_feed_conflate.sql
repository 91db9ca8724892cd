SELECT instrument, scale, time_bucket(INTERVAL 250 MILLISECONDS, log_time) AS interval_start,
       seq, direction, prev_ext, ext, price, count(*) OVER together AS merged
FROM overshoot_feed_decode
WINDOW together AS (PARTITION BY instrument, scale, interval_start)
QUALIFY seq = max(seq) OVER together
