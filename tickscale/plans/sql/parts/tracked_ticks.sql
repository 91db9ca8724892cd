WITH path AS (FROM tick_path), lanes AS ($fresh_lanes)
FROM ($tracker_rule)
