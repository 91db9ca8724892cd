SELECT instrument, ts, pattern AS to_pattern,
       lag(pattern) OVER (PARTITION BY instrument ORDER BY seq) AS from_pattern
FROM scale_patterns
QUALIFY from_pattern IS NOT NULL
