SELECT seq, msg_key, msg_value, log_time, reason FROM judged_quotes WHERE reason IS NOT NULL
