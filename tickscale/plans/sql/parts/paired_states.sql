WITH messages AS (FROM paired_overshoot_feed)
FROM ($state_decoding)
