SELECT msg_key AS instrument, seq, log_time, ts,
       try_cast(bids[1] ->> '$.price' AS DOUBLE) AS bid,
       try_cast(asks[1] ->> '$.price' AS DOUBLE) AS ask,
       (bid + ask) / 2 AS price
FROM judged_quotes
WHERE reason IS NULL
