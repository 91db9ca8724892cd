SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY seq) AS n,
       (ts AT TIME ZONE 'UTC')::DATE AS quote_day
FROM quotes_decode
