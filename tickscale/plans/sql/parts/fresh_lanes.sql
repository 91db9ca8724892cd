-- One series without a state for every instrument of `path` and every scale.
SELECT instrument, scale, NULL::INT AS direction, NULL::DOUBLE AS prev_ext, NULL::DOUBLE AS ext
FROM path, scales
WHERE n = 1
