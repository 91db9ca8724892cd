SELECT e.*, (1 + 4 * (seq - lo) // (hi - lo + 1))::INT AS run
FROM dchange_events e, (SELECT min(seq)::HUGEINT AS lo, max(seq)::HUGEINT AS hi FROM ticks)
