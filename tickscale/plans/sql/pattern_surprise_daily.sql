SELECT instrument, (ts AT TIME ZONE 'UTC')::DATE AS quote_day, count(*) AS transitions,
       sum(-ln(probability)) AS total_surprise, avg(-ln(probability)) AS mean_surprise,
       max(-ln(probability)) AS max_surprise
FROM pattern_steps JOIN pattern_transitions USING (from_pattern, to_pattern)
GROUP BY instrument, quote_day
