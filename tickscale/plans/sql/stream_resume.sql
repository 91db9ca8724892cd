SELECT feed, series_key,
       count(*) FILTER (2 * seq::HUGEINT <= both_ends) AS before_stop,
       count(*) FILTER (2 * seq::HUGEINT > both_ends) AS after_restart,
       max(seq) AS last_seq, arg_max(direction, seq) AS last_direction,
       arg_max(prev_ext, seq) AS last_prev_ext
FROM both_feeds, (SELECT min(seq)::HUGEINT + max(seq) AS both_ends FROM pricing)
GROUP BY feed, series_key
