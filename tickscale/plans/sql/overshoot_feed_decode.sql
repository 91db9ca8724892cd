WITH messages AS (FROM overshoot_feed)
FROM ($state_decoding)
