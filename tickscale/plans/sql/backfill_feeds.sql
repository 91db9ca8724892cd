SELECT feed, quote_day, series_key, count(*) AS messages, max(seq) AS last_seq,
       arg_max(m.direction, seq) AS last_direction, arg_max(m.prev_ext, seq) AS last_prev_ext
FROM both_feeds m JOIN tracked_quotes USING (series_key, seq)
GROUP BY feed, quote_day, series_key
