"""Analyses for selecting which scales to track."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, get, lit

from tickscale.detection.detectors import Classic, Tracker
from tickscale.detection.digests import turning_prices
from tickscale.detection.scan import scan
from tickscale.detection.trace import Arrays, Trace
from tickscale.functions.aggregates import sql_columns
from tickscale.functions.clock import utc_date
from tickscale.functions.series import scale_array
from tickscale.scratch import materialize
from tickscale.sources.ticks import build_tick_timeline, get_valid_ticks

_BISECTIONS_PER_SCAN = 4


def sweep_scales(
    ticks: DataFrame, steps: int = 250, steps_per_percent: int = 50
) -> DataFrame:
    """Return the tracker's reversal count and last reversal for an evenly spaced grid of scales."""
    grid = [step_no / steps_per_percent for step_no in range(1, steps + 1)]
    schema = "scale double, reversals bigint, turn_seq bigint"
    timeline = build_tick_timeline(ticks, row_weight=1 + steps / 100).select("price")
    return scan(
        timeline, Tracker(remember=["seq"]), grid, Trace.final_states, schema
    ).selectExpr(
        "instrument",
        f"cast(rint(scale * {steps_per_percent}) AS int) AS step_no",
        "scale",
        "reversals",
        "if(reversals > 0, turn_seq, NULL) AS last_reversal_seq",
    )


def _build_bisection_grid(low: float, high: float, bisections: int) -> list[float]:
    """Return both endpoints and every midpoint reachable within `bisections` steps, in order."""
    if bisections == 0:
        return [low, high]
    midpoint = (low + high) / 2
    return (
        _build_bisection_grid(low, midpoint, bisections - 1)
        + _build_bisection_grid(midpoint, high, bisections - 1)[1:]
    )


def calibrate_scales(
    ticks: DataFrame,
    reversals_per_day: int = 5,
    low: float = 0.02,
    high: float = 5.0,
    halvings: int = 12,
) -> DataFrame:
    """Bisect for each instrument's scale with about `reversals_per_day` classic reversals a day.

    Only trading days count. The result is the upper bound of the final interval, so it meets the
    target unless `high` does not. The archive is shuffled once, to reduce it to the ticks relevant
    at scales of `low` and above. Each scan of those ticks counts the reversals at all midpoints
    that the next few bisection steps could visit.
    """
    if halvings < 1:
        raise ValueError("the search needs at least one halving")
    grid = _build_bisection_grid(low, high, halvings)
    scale_at_point = get(scale_array(grid), "point")
    timeline = turning_prices(build_tick_timeline(ticks), low)
    target = (count_distinct(utc_date("ts")) * reversals_per_day).alias("target")
    search_state = get_valid_ticks(ticks).groupBy("instrument").agg(target)
    search_state = search_state.withColumn("point", lit(len(grid) - 1))

    for remaining in range(halvings, 0, -_BISECTIONS_PER_SCAN):
        depth = min(remaining, _BISECTIONS_PER_SCAN)
        stride = 2 ** (remaining - depth)
        search_state = materialize(search_state)
        points_sql = f"explode(sequence(point - {2**remaining - stride}, point, {stride})) AS point"
        candidates = search_state.selectExpr("instrument", points_sql).withColumn(
            "scale", scale_at_point
        )
        schema = "scale double, reversals bigint"
        counts = scan(
            timeline,
            Classic(),
            grid,
            Trace.final_states,
            schema,
            saved=candidates,
            only_saved=True,
        )
        search_state = _bisect_intervals(search_state, counts, depth, stride)
    return search_state.select(
        "instrument", "target", scale_at_point.alias("scale"), "reversals"
    )


def _bisect_intervals(
    search_state: DataFrame, counts: DataFrame, depth: int, stride: int
) -> DataFrame:
    """Lower each upper bound, `point`, by running `depth` bisection steps over the candidates."""
    counts_by_scale_desc = (
        "sort_array(collect_list(struct(scale, reversals)), false).reversals"
    )
    step_sizes = ", ".join(str(2**level) for level in reversed(range(depth)))
    bisection_sql = (
        "(down, jump) -> if(counts[down + jump] > target, down, down + jump)"
    )
    return (
        search_state.join(
            counts.groupBy("instrument").agg(*sql_columns(counts=counts_by_scale_desc)),
            "instrument",
        )
        .withColumn(
            "steps_down", expr(f"aggregate(array({step_sizes}), 0, {bisection_sql})")
        )
        .selectExpr(
            "instrument",
            "target",
            f"point - steps_down * {stride} AS point",
            "counts[steps_down] AS reversals",
        )
    )


def _count_wide_spreads(trace: Trace) -> Arrays:
    scales = trace.entry["scale"]
    reversals = trace.reversals()
    is_wide = reversals["spread_pct"] >= reversals["scale"]
    return {
        "scale": scales,
        "tick_count": np.full(trace.lane_count, trace.tick_count),
        "wide_ticks": (trace.ticks["spread_pct"] >= scales[:, None]).sum(axis=1),
        "reversals": trace.count_by_lane(reversals.rows),
        "wide_reversals": trace.count_by_lane(reversals.rows[is_wide]),
    }


def wide_spreads(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Count the ticks and reversals per series whose spread is at least as wide as the scale."""
    count_columns = ("tick_count", "wide_ticks", "reversals", "wide_reversals")
    schema = ", ".join(["scale double", *(f"{name} bigint" for name in count_columns)])
    spread = expr("100 * (ask - bid) / price AS spread_pct")
    timeline = build_tick_timeline(ticks).select("price", spread)
    return (
        scan(timeline, Tracker(), scales, _count_wide_spreads, schema)
        .groupBy("instrument", "scale")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
