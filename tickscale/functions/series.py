"""Series keys: message keys that combine an instrument and a scale, such as `EUR_USD_0.5`."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    greatest,
    left,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    when,
)


def scale_array(scales: Iterable[float]) -> Column:
    """Build a literal array of doubles. One JSON literal is much cheaper than one per element."""
    return from_json(lit(json.dumps(list(scales))), "array<double>")


def format_scale(scale: Column) -> Column:
    """Format a positive number as the shortest decimal with a fraction: 5.0, 0.25, 0.0001."""
    text = scale.cast("string")
    return when((scale >= 1e-3) & (scale < 1e7), text).otherwise(
        _expand_scientific_notation(text)
    )


def _expand_scientific_notation(text: Column) -> Column:
    """Convert Spark's notation for very small or large doubles (`1.25E-4`) to plain decimal."""
    digits = regexp_replace(text, r"\.|0*E.*", "")
    decimal_pos = substring_index(text, "E", -1).try_cast("int") + 1
    small = concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
    padded = rpad(digits, greatest(length(digits), decimal_pos + 1), "0")
    large = overlay(padded, lit("."), decimal_pos + 1, 0)
    return when(decimal_pos <= 0, small).otherwise(large)


def series_key(instrument: Column, scale: Column) -> Column:
    """Build the message key under which a series is published."""
    return concat(instrument, lit("_"), format_scale(scale))


def parse_key_instrument(key: Column) -> Column:
    """Extract the instrument, which is everything before a series key's last underscore."""
    return left(key, length(key) - length(substring_index(key, "_", -1)) - 1)


def parse_key_scale(key: Column) -> Column:
    """Extract the scale after a series key's last underscore, or null if missing or invalid."""
    return when(key.contains("_"), substring_index(key, "_", -1).try_cast("double"))


def key_matches_scale(key: Column, scale: Column) -> Column:
    """Check whether a key ends with an underscore followed by exactly the formatted scale."""
    return key.endswith(series_key(lit(""), scale))
