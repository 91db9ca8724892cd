-- Every message that the live application publishes for the quote log.
SELECT 'overshoot' AS feed, series_key, seq, direction, prev_ext FROM stream_quotes_to_overshoot
UNION ALL
SELECT 'dchange', series_key, seq, direction, prev_ext FROM stream_quotes_to_dchange
