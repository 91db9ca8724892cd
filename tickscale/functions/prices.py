"""Price arithmetic.

Every formula is evaluated left to right in double precision. Reordering the operations would
change the floating-point rounding, and therefore the result for a price exactly at a threshold.
"""

from pyspark.sql import Column


def is_finite_positive(value: Column) -> Column:
    """Return true for a finite positive number and false otherwise, including for null and NaN."""
    return value.isNotNull() & (value > 0) & (value < float("inf"))


def mid_price(bid: Column, ask: Column) -> Column:
    """Return the midpoint of the bid and ask prices."""
    return (bid + ask) / 2


def percent_change(start: Column, end: Column) -> Column:
    """Return the signed change from `start` to `end` as a percentage of `start`."""
    return 100 * (end - start) / start


def scaled_move(start: Column, end: Column, scale: Column) -> Column:
    """Return the signed percent change from `start` to `end` in multiples of `scale`."""
    return percent_change(start, end) / scale
