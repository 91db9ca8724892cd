"""Scales: the price thresholds, in percent, at which trends are tracked."""

from collections.abc import Iterable

# Default thresholds in percent, approximately log-spaced.
DEFAULT_SCALES = (
    5.0,
    4.0,
    3.15,
    2.5,
    2.0,
    1.6,
    1.25,
    1.0,
    0.8,
    0.63,
    0.5,
    0.4,
    0.31,
    0.25,
    0.2,
    0.16,
    0.12,
    0.1,
    0.08,
    0.06,
    0.05,
    0.04,
    0.03,
    0.02,
)

# The scale list is sent to every task, so its length is capped.
MAX_SCALES = 10_000


def validate_scales(scales: Iterable[float]) -> tuple[float, ...]:
    """Check that scales are distinct and strictly between 0 and 100; return them largest first."""
    values = [float(scale) for scale in scales]
    if len(values) > MAX_SCALES:
        raise ValueError(f"at most {MAX_SCALES} scales are supported")
    out_of_range = [scale for scale in values if not 0 < scale < 100]
    if out_of_range:
        raise ValueError(f"scales must lie between 0 and 100, got {out_of_range}")
    if len(set(values)) < len(values):
        raise ValueError(f"scales must be distinct, got {values}")
    return tuple(sorted(values, reverse=True))
