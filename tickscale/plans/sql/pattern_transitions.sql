SELECT from_pattern, to_pattern, count(*) AS transitions, count(DISTINCT instrument) AS instruments,
       count(*) / sum(count(*)) OVER (PARTITION BY from_pattern) AS probability
FROM pattern_steps
GROUP BY from_pattern, to_pattern
