WITH path AS (FROM tick_path)
FROM ($classic_rule)
