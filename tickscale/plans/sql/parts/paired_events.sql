WITH messages AS (FROM paired_dchange_feed)
FROM ($event_decoding)
