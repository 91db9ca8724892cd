-- The good rows of `messages`, each once.
WITH parsed AS (
    SELECT DISTINCT msg_key, seq, log_time,
           json_extract(if(json_valid(msg_value), msg_value, NULL),
                        ['$.direction', '$.scale', '$.prevExt']) AS fields
    FROM messages
), typed AS (
    SELECT *, [try_cast(field::VARCHAR AS DOUBLE) FOR field IN fields[2:]] AS numbers FROM parsed
)
SELECT regexp_extract(msg_key, '(?s)(.*)_', 1) AS instrument, numbers[1] AS scale, seq, log_time,
       try_cast(fields[1] AS INT) AS direction, numbers[2] AS prev_ext
FROM typed
WHERE fields[1]::VARCHAR IN ('1', '-1')
  AND list_bool_and([coalesce(isfinite(x) AND x > 0, false) FOR x IN numbers])
  AND ends_with(msg_key, '_' || numbers[1])
