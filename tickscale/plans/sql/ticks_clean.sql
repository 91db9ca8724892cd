SELECT DISTINCT instrument, seq, ts, bid, ask, (bid + ask) / 2 AS price
FROM ticks
WHERE instrument IS NOT NULL AND ts IS NOT NULL
  AND isfinite(bid) AND bid > 0 AND isfinite(ask) AND ask > 0
