"""States, events and trend legs under the classic directional-change rule."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tickscale.analytics.tracking import states_per_tick
from tickscale.detection.detectors import Classic, IntrinsicClock
from tickscale.detection.scan import scan
from tickscale.detection.spans import SpanReport, after_every_tick
from tickscale.detection.trace import Selection, Trace
from tickscale.sources.ticks import build_tick_timeline

# Detector and output schema for classic events, shared by batch and streaming scans.
EVENT_DETECTOR = Classic(remember=("seq", "ts"))
EVENT_COLUMNS = """
    scale double, seq bigint, ts timestamp, direction int, price double,
    prev_ext double, prev_ext_seq bigint, prev_ext_ts timestamp
"""
EVENT_COLUMN_RENAMES = {"prev_ext_seq": "ext_seq", "prev_ext_ts": "ext_ts"}

_TREND_COLUMNS = """
    scale double, direction int, reversals bigint, is_final boolean, ts timestamp,
    prev_ext double, prev_ext_seq bigint, prev_ext_ts bigint, prev_ext_tick_no bigint,
    turn_price double, turn_seq bigint, turn_ts bigint, turn_tick_no bigint,
    ext double, ext_seq bigint, ext_ts bigint, ext_tick_no bigint
"""
_LEG_MEASURES = {
    "confirm_seq": "turn_seq",
    "start_seq": "prev_ext_seq",
    "end_seq": "ext_seq",
    "direction": "direction",
    "move_pct": "100 * abs(ext - prev_ext) / prev_ext",
    "overshoot_pct": "100 * abs(ext - turn_price) / turn_price",
    "dc_ticks": "turn_tick_no - prev_ext_tick_no",
    "overshoot_ticks": "ext_tick_no - turn_tick_no",
    "dc_micros": "turn_ts - prev_ext_ts",
    "overshoot_micros": "ext_ts - turn_ts",
}


def classic_states(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return the mode and extremum after each tick, for each scale.

    The mode is the direction of the next reversal: `DOWN` in an uptrend and `UP` in a downtrend.
    """
    schema = "scale double, seq bigint, ts timestamp, direction int, ext double, price double"
    mode_expr = "if(direction = 1, 'DOWN', 'UP') AS mode"
    states = states_per_tick(
        ticks, Classic(), scales, SpanReport(after_every_tick, schema)
    )
    return states.selectExpr(
        "instrument", "scale", "seq", "ts", mode_expr, "ext AS x_ext", "price"
    )


def classic_events(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return each reversal with the turning point it confirms (`prev_ext`, `ext_seq`, `ext_ts`)."""
    timeline = build_tick_timeline(ticks).select("ts", "price")
    events = scan(timeline, EVENT_DETECTOR, scales, Trace.reversals, EVENT_COLUMNS)
    return events.withColumnsRenamed(EVENT_COLUMN_RENAMES)


def _select_all_trends(trace: Trace) -> Selection:
    return trace.and_final_states(trace.finished_trends())


def classic_trends(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return all trends for each series, with the same metrics as `trend_legs`.

    `is_leg` is false for a series' unconfirmed first trend and its incomplete last trend. `leg_no`
    numbers a series' legs from 1, `confirm_*` describes the tick that confirmed the trend, and
    `close_ts` is the timestamp of the tick that confirmed the next trend.
    """
    detector = Classic(remember=("seq", "ts", "tick_no", "price"))
    timeline = build_tick_timeline(ticks).select("ts", "price")
    return scan(
        timeline, detector, scales, _select_all_trends, _TREND_COLUMNS
    ).selectExpr(
        "instrument",
        "scale",
        *(f"{expr} AS {name}" for name, expr in _LEG_MEASURES.items()),
        "reversals > 0 AND NOT is_final AS is_leg",
        "reversals AS leg_no",
        "turn_tick_no AS confirm_tick_no",
        "100 * abs(turn_price - prev_ext) / prev_ext AS confirm_pct",
        "timestamp_micros(turn_ts) AS confirm_ts",
        "ts AS close_ts",
    )


def trend_legs(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return the completed trends between consecutive turning points.

    The confirming tick splits each leg into a directional-change phase (`dc_*`) and an overshoot.
    """
    legs = classic_trends(ticks, scales).where("is_leg")
    return legs.select("instrument", "scale", *_LEG_MEASURES)


def clock_events(trace: Trace) -> Selection:
    """Select the state at each event of an `IntrinsicClock` scan."""
    return trace.caused(np.flatnonzero(trace.states["is_event"]))


def intrinsic_events(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return numbered intrinsic-time events, one per reversal or further scale-sized move."""
    schema = """
        scale double, seq bigint, ts timestamp, price double,
        is_turn boolean, direction int, event_no bigint
    """
    timeline = build_tick_timeline(ticks).select("ts", "price")
    kind_expr = "if(is_turn, 'reversal', 'overshoot') AS kind"
    return scan(timeline, IntrinsicClock(), scales, clock_events, schema).selectExpr(
        "instrument", "scale", "seq", "ts", "price", kind_expr, "direction", "event_no"
    )
