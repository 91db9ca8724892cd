SELECT instrument, floor(prev_ext / (10 * pip_size))::BIGINT AS band,
       sum(count(*)) OVER (PARTITION BY instrument)::BIGINT AS total_turns, count(*) AS turns
FROM classic_dc_events JOIN currency_pairs USING (instrument)
GROUP BY instrument, band
QUALIFY turns > 0.03::DOUBLE * total_turns
