SELECT * EXCLUDE (status) FROM dchange_feed_repair WHERE status = 'kept'
