SELECT instrument, quote_day, count(*) AS quotes, min(seq) AS first_seq, max(seq) AS last_seq,
       min(bid) AS low_bid, max(ask) AS high_ask
FROM quote_path
GROUP BY instrument, quote_day
