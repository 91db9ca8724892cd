WITH messages AS (FROM dchange_feed)
FROM ($event_decoding)
