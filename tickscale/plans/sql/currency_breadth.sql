WITH closing AS (
    SELECT scale, quote_day, base_currency, quote_currency, arg_max(direction, seq) AS direction
    FROM tracked_ticks JOIN currency_pairs USING (instrument)
    GROUP BY instrument, scale, quote_day, base_currency, quote_currency
), votes AS (
    SELECT base_currency AS currency, scale, quote_day, direction AS vote FROM closing
    UNION ALL
    SELECT quote_currency, scale, quote_day, -direction FROM closing
)
SELECT currency, scale, quote_day,
       count(*) FILTER (vote = 1) AS votes_for, count(*) FILTER (vote = -1) AS votes_against,
       (votes_for - votes_against) / (votes_for + votes_against) AS breadth
FROM votes
GROUP BY currency, scale, quote_day
