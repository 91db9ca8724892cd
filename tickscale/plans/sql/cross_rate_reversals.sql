WITH crosses AS (
    SELECT a.instrument AS leg_a, b.instrument AS leg_b,
           row_number() OVER (ORDER BY a.instrument, b.instrument) AS cross_no
    FROM currency_pairs a
    JOIN currency_pairs b
      ON a.base_currency = b.base_currency AND a.quote_currency < b.quote_currency
    WHERE NOT EXISTS (
        FROM currency_pairs c
        WHERE list_sort([c.base_currency, c.quote_currency]) = [a.quote_currency, b.quote_currency])
), rates AS (
    SELECT cross_no AS instrument, leg_a, leg_b, row_number() OVER merged AS place,
           last_value(if(t.instrument = leg_b, t.price, NULL) IGNORE NULLS) OVER merged
           / last_value(if(t.instrument = leg_a, t.price, NULL) IGNORE NULLS) OVER merged AS price
    FROM crosses JOIN ticks_clean t ON t.instrument IN (leg_a, leg_b)
    WINDOW merged AS (PARTITION BY cross_no ORDER BY ts, t.instrument = leg_b, seq)
), path AS (
    SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY place) AS n
    FROM rates
    WHERE price IS NOT NULL
)
SELECT leg_a, leg_b, scale, count(*) AS points, count(*) FILTER (is_turn) AS reversals,
       arg_max(price, n) AS last_rate, arg_max(x_ext, n) AS last_x_ext
FROM ($classic_rule)
GROUP BY leg_a, leg_b, scale
