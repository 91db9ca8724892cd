SELECT time_bucket(INTERVAL 1 HOUR, m.log_time) AS hour_start, count(*) AS messages,
       count(m.reason) AS bad, count(*) FILTER (q.bid > q.ask) AS crossed,
       count(*) FILTER (q.log_time > q.ts + INTERVAL 1 SECOND) AS late,
       max(epoch_us(q.log_time) - epoch_us(q.ts)) AS max_delay_micros
FROM judged_quotes m LEFT JOIN quotes_decode q ON q.instrument = m.msg_key AND q.seq = m.seq
GROUP BY hour_start
