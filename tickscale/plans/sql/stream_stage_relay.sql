SELECT feed, series_key, f.seq, log_time, direction, prev_ext
FROM both_feeds f
JOIN quotes_decode q ON q.seq = f.seq AND q.instrument = regexp_extract(series_key, '(?s)(.*)_', 1)
