"""Trend states and directional changes computed from a tick archive using the tracker rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickscale.detection.detectors import Detector, Tracker
from tickscale.detection.scan import scan
from tickscale.detection.spans import (
    SpanReport,
    after_every_tick,
    after_new_prices,
    before_every_tick,
)
from tickscale.detection.trace import Trace
from tickscale.functions.prices import scaled_move
from tickscale.sources.ticks import build_tick_timeline

_TREND_COLUMNS = (
    "scale double, seq bigint, ts timestamp, direction int, prev_ext double"
)
STATE_COLUMNS = f"{_TREND_COLUMNS}, ext double, price double"
EVENT_COLUMNS = f"{_TREND_COLUMNS}, is_seed boolean"


def states_per_tick(
    ticks: DataFrame, detector: Detector, scales: Sequence[float], report: SpanReport
) -> DataFrame:
    """Run a detector over the archive and return about one row per tick and scale."""
    timeline = build_tick_timeline(ticks, row_weight=2).select("ts", "price")
    chunks = scan(timeline, detector, scales, report, report.packed_columns)
    return report.unfold(report.spans(chunks))


def trend_states(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return the direction and both extrema after every tick, at every scale."""
    return states_per_tick(
        ticks, Tracker(), scales, SpanReport(after_every_tick, STATE_COLUMNS)
    )


def changed_states(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return trend states with consecutive duplicates removed: A, B, A, A becomes A, B, A."""
    report = SpanReport(after_new_prices, STATE_COLUMNS)
    return states_per_tick(ticks, Tracker(), scales, report)


def latest_states(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return each series' state after its last tick in arrival order."""
    timeline = build_tick_timeline(ticks).select("ts", "price")
    return scan(timeline, Tracker(), scales, Trace.final_states, STATE_COLUMNS)


def directional_changes(
    ticks: DataFrame, scales: Sequence[float], order_by: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """Return each series' initial state, flagged `is_seed`, and every subsequent reversal."""
    timeline = build_tick_timeline(ticks, order_by).select("ts", "price")
    return scan(timeline, Tracker(), scales, Trace.directional_changes, EVENT_COLUMNS)


def scaled_moves(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Compute each tick's distance from the turning point (`os`) and the extremum (`e_dist`).

    Both are signed, in multiples of the scale, and use the state before the tick, so they are
    null for a series' first tick.
    """
    schema = "scale double, seq bigint, tick_no bigint, price double, prev_ext double, ext double"
    prev_states = states_per_tick(
        ticks, Tracker(), scales, SpanReport(before_every_tick, schema)
    )
    price = when(col("tick_no") > 1, col("price"))
    return prev_states.select(
        "instrument",
        "scale",
        "seq",
        scaled_move(col("prev_ext"), price, col("scale")).alias("os"),
        scaled_move(col("ext"), price, col("scale")).alias("e_dist"),
    )
