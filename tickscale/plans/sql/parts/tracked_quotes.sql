WITH path AS (FROM quote_path), lanes AS ($fresh_lanes)
SELECT *, instrument || '_' || scale AS series_key FROM ($tracker_rule)
