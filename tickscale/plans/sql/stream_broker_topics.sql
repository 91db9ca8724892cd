SELECT if(feed = 'overshoot', 'overshoots', 'dchange') AS topic, series_key, count(*) AS messages,
       max(seq) AS last_seq, arg_max(direction, seq) AS last_direction,
       arg_max(prev_ext, seq) AS last_prev_ext, 'folder' AS transport
FROM both_feeds
GROUP BY feed, series_key
