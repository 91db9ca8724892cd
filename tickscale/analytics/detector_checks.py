"""Diagnostics for detector disagreement and stale tracker trends."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickscale.detection.detectors import Classic, MagnitudeTracker, Tracker
from tickscale.detection.panel import CompositeDetector, CompositeTrace
from tickscale.detection.scan import scan
from tickscale.detection.trace import Arrays, Trace
from tickscale.functions.aggregates import sql_columns
from tickscale.sources.ticks import build_tick_timeline

_COMPARISON_COUNTS = (
    "tick_count",
    "tracker_reversals",
    "classic_reversals",
    "magnitude_reversals",
    "agreeing_ticks",
    "shared_reversals",
)


def _count_agreements(trace: CompositeTrace) -> Arrays:
    tracker = trace.members["tracker"]
    classic = trace.members["classic"]
    agrees = tracker.by_lane_and_tick("direction") == classic.by_lane_and_tick(
        "direction"
    )
    is_classic_turn = np.zeros_like(agrees)
    is_classic_turn[classic.lane[classic.turns], classic.at[classic.turns]] = True
    is_shared = (agrees & is_classic_turn)[
        tracker.lane[tracker.turns], tracker.at[tracker.turns]
    ]
    return {
        "scale": tracker.entry["scale"],
        "tick_count": np.full(tracker.lane_count, tracker.tick_count),
        **{
            f"{name}_reversals": t.count_by_lane(t.turns)
            for name, t in trace.members.items()
        },
        "agreeing_ticks": agrees.sum(axis=1),
        "shared_reversals": tracker.count_by_lane(tracker.turns[is_shared]),
    }


def compare_detectors(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return reversal counts per detector and tracker/classic agreement counts for each series."""
    detector = CompositeDetector(
        tracker=Tracker(), classic=Classic(), magnitude=MagnitudeTracker()
    )
    schema = ", ".join(
        ["scale double", *(f"{name} bigint" for name in _COMPARISON_COUNTS)]
    )
    return (
        scan(
            build_tick_timeline(ticks).select("price"),
            detector,
            scales,
            _count_agreements,
            schema,
        )
        .groupBy("instrument", "scale")
        .agg(*(F.sum(name).alias(name) for name in _COMPARISON_COUNTS))
    )


def _find_stale_runs(trace: Trace) -> Arrays:
    """Find runs of consecutive stale ticks in one chunk. The state is constant within a run."""
    price = trace.ticks["price"]
    seq = trace.ticks["seq"]
    direction = trace.by_lane_and_tick("direction")
    ext = trace.by_lane_and_tick("ext")
    is_stale = (price - trace.by_lane_and_tick("prev_ext")) * direction <= 0
    lane, boundaries = np.nonzero(np.diff(is_stale, prepend=False, append=False))
    lane = lane[::2]
    start = boundaries[::2]
    end = boundaries[1::2]
    distance = np.where(is_stale, np.abs(price - ext), 0).ravel()
    max_distance = np.maximum.reduceat(distance, lane * trace.tick_count + start)
    return {
        "scale": trace.entry["scale"][lane],
        "first_no": trace.ticks["tick_no"][start],
        "first_seq": seq[start],
        "last_seq": seq[end - 1],
        "tick_count": end - start,
        "direction": direction[lane, start],
        "worst_pct": 100 * max_distance / ext[lane, start],
        "is_open": (end == trace.tick_count) & trace.is_final,
    }


def _merge_adjacent_runs(runs: DataFrame, scope: Column) -> DataFrame:
    """Merge contiguous runs within each series and scope (gaps and islands)."""
    keys = ("instrument", "scale", "scope")
    cumulative_ticks = F.sum("tick_count").over(
        Window.partitionBy(*keys).orderBy("first_no")
    )
    island_id = col("first_no") + col("tick_count") - cumulative_ticks
    agg_exprs = sql_columns(
        first_no="min(first_no)",
        first_seq="min(first_seq)",
        last_seq="max(last_seq)",
        tick_count="sum(tick_count)",
        direction="min(direction)",
        worst_pct="max(worst_pct)",
        is_open="bool_or(is_open)",
    )
    labelled_runs = runs.withColumn("scope", scope).withColumn(
        "ticks_outside", island_id
    )
    return (
        labelled_runs.groupBy(*keys, "ticks_outside")
        .agg(*agg_exprs)
        .drop("ticks_outside")
    )


def stale_episodes(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return the intervals in which the price is at or beyond the tracker's previous extremum.

    The tracker misses a reversal when the price gaps that far, and reports the old trend until
    the price returns. `is_open` marks an episode that extends to the series' last tick.
    """
    schema = """
        scale double, segment int, first_no bigint, first_seq bigint, last_seq bigint,
        tick_count bigint, direction int, worst_pct double, is_open boolean
    """
    timeline = build_tick_timeline(ticks).select("price")
    runs = scan(timeline, Tracker(), scales, _find_stale_runs, schema)
    episodes = _merge_adjacent_runs(runs, col("segment"))
    if timeline.is_split:
        # Only a segment's first and last episodes can continue across a segment boundary.
        window = Window.partitionBy("instrument", "scale", "scope")
        start = col("first_no")
        is_interior = (start > F.min(start).over(window)) & (
            start < F.max(start).over(window)
        )
        episodes = _merge_adjacent_runs(episodes, when(is_interior, start))
    return episodes.drop("scope", "first_no")
