-- Each distinct quote message with its parsed parts and the reason, if any, to reject it.
WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(msg_value), msg_value, NULL)::JSON AS payload FROM pricing
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(payload ->> '$.time',
                         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?Z')
                THEN try_cast(regexp_replace(payload ->> '$.time', '(\.\d{3})\d+', '\1')
                              AS TIMESTAMPTZ)
           END AS ts,
           json_extract(payload, '$.bids[*]') AS bids,
           json_extract(payload, '$.asks[*]') AS asks
    FROM parsed
)
SELECT *,
       CASE WHEN msg_key IS NULL THEN 'no_key'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN len(bids) = 0 OR len(asks) = 0 THEN 'bad_book'
            WHEN NOT list_bool_and([
                coalesce(isfinite(try_cast(entry ->> '$.price' AS DOUBLE))
                         AND try_cast(entry ->> '$.price' AS DOUBLE) > 0
                         AND json_type(entry, '$.liquidity') IN ('BIGINT', 'UBIGINT')
                         AND try_cast(entry ->> '$.liquidity' AS BIGINT) IS NOT NULL, false)
                FOR entry IN bids || asks]) THEN 'bad_book'
       END AS reason
FROM typed
