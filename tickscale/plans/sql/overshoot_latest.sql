SELECT * FROM overshoot_scan QUALIFY seq = max(seq) OVER (PARTITION BY instrument, scale)
