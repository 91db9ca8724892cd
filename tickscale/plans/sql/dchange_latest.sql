SELECT *, count(*) OVER series - 1 AS superseded
FROM dchange_feed_decode
WINDOW series AS (PARTITION BY instrument, scale)
QUALIFY seq = max(seq) OVER series
