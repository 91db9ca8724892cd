"""Multi-scale trend patterns.

An instrument's pattern has one letter per scale, largest scale first: `U` where the classic
detector reports an uptrend and `D` where it reports a downtrend.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tickscale.detection.detectors import Classic
from tickscale.detection.scan import scan
from tickscale.detection.trace import Arrays, Trace
from tickscale.functions.aggregates import sql_columns
from tickscale.functions.clock import utc_date
from tickscale.operators.stationary import compute_stationary_distribution
from tickscale.scratch import materialize
from tickscale.sources.ticks import build_tick_timeline

_TRANSITION_KEYS = ("from_pattern", "to_pattern")

# Sketches with 2^14 registers have a standard error below one percent.
_HLL_PRECISION_BITS = 14


def _find_pattern_changes(trace: Trace) -> tuple[np.ndarray, np.ndarray]:
    """Return the tick indices of pattern changes, and the patterns on entry and after each one."""
    change_indices = np.unique(trace.directional_changes().at)
    directions_after = trace.after(change_indices)["direction"].reshape(
        trace.lane_count, len(change_indices)
    )
    directions = np.vstack([trace.entry["direction"], directions_after.T])
    letters = np.ascontiguousarray(np.where(directions > 0, b"U", b"D"))
    return change_indices, letters.view(f"S{trace.lane_count}").ravel()


def _report_completed_patterns(trace: Trace) -> Arrays:
    """Return the patterns ending in this chunk. The entry pattern began at the latest reversal."""
    change_indices, patterns = _find_pattern_changes(trace)
    latest_lane = np.argmax(trace.entry["turn_tick_no"])
    runs = {
        name: np.append(
            trace.entry[f"turn_{name}"][latest_lane], trace.ticks[name][change_indices]
        )
        for name in ("seq", "ts", "tick_no")
    }
    end_tick_no = (
        trace.ticks["tick_no"][-1] + 1 if trace.is_final else runs["tick_no"][-1]
    )
    runs |= {
        "pattern": patterns,
        "ticks_held": np.diff(runs["tick_no"], append=end_tick_no),
    }
    return {name: values[runs["ticks_held"] > 0] for name, values in runs.items()}


def scale_patterns(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return each instrument's initial pattern and every change, with durations in ticks."""
    schema = "seq bigint, ts timestamp, pattern string, ticks_held bigint"
    detector = Classic(remember=("seq", "ts", "tick_no"))
    timeline = build_tick_timeline(ticks).select("ts", "price")
    up_scales = "length(replace(pattern, 'D')) AS up_scales"
    patterns = scan(timeline, detector, scales, _report_completed_patterns, schema)
    return patterns.selectExpr(
        "instrument", "seq", "ts", "pattern", up_scales, "ticks_held"
    )


def _report_pattern_steps(trace: Trace) -> Arrays:
    change_indices, patterns = _find_pattern_changes(trace)
    return {
        "ts": trace.ticks["ts"][change_indices],
        "from_pattern": patterns[:-1],
        "to_pattern": patterns[1:],
    }


def pattern_steps(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return each pattern transition and its day. An instrument starts with a self-transition."""
    schema = "ts timestamp, from_pattern string, to_pattern string"
    steps = scan(
        build_tick_timeline(ticks).select("ts", "price"),
        Classic(),
        scales,
        _report_pattern_steps,
        schema,
    )
    return steps.select(
        "instrument", utc_date("ts").alias("quote_day"), *_TRANSITION_KEYS
    )


def _with_transition_probability(transitions: DataFrame) -> DataFrame:
    """Add each pair's share of all transitions out of `from_pattern`. Expects one row per pair."""
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_pattern"))
    return transitions.withColumn("probability", col("transitions") / outgoing_total)


def pattern_transitions(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Compute the count, distinct instrument count and probability of each pattern transition."""
    return _with_transition_probability(
        pattern_steps(ticks, scales)
        .where("from_pattern <> to_pattern")
        .groupBy(*_TRANSITION_KEYS)
        .agg(
            *sql_columns(
                transitions="count(*)", instruments="count(DISTINCT instrument)"
            )
        )
    )


def daily_surprise(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Aggregate the surprisal, -ln(probability), of transitions per instrument and day."""
    daily_counts = materialize(
        pattern_steps(ticks, scales)
        .where("from_pattern <> to_pattern")
        .groupBy("instrument", "quote_day", *_TRANSITION_KEYS)
        .agg(count("*").alias("times"))
    )
    probabilities = _with_transition_probability(
        daily_counts.groupBy(*_TRANSITION_KEYS).agg(F.sum("times").alias("transitions"))
    )
    aggregations = sql_columns(
        transitions="sum(times)",
        total_surprise="sum(times * surprise)",
        mean_surprise="sum(times * surprise) / sum(times)",
        max_surprise="max(surprise)",
    )
    surprisals = probabilities.selectExpr(
        *_TRANSITION_KEYS, "abs(ln(probability)) AS surprise"
    )
    return (
        daily_counts.join(surprisals, list(_TRANSITION_KEYS))
        .groupBy("instrument", "quote_day")
        .agg(*aggregations)
    )


def stationary_distribution(
    ticks: DataFrame, scales: Sequence[float], damping: float = 0.85
) -> DataFrame:
    """Return each pattern's visit count and stationary probability in the fitted Markov chain."""
    transition_counts = materialize(
        pattern_steps(ticks, scales)
        .groupBy(*_TRANSITION_KEYS)
        .agg(count("*").alias("transitions"))
    )
    visits = transition_counts.groupBy(col("to_pattern").alias("node")).agg(
        F.sum("transitions").alias("visits")
    )
    edges = _with_transition_probability(
        transition_counts.where("from_pattern <> to_pattern")
    ).selectExpr("from_pattern AS source", "to_pattern AS target", "probability")
    distribution = visits.join(
        compute_stationary_distribution(visits, edges, damping), "node"
    )
    return distribution.selectExpr(
        "node AS pattern", "visits", "share AS long_run_share"
    )


def approx_distinct_patterns(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Estimate the daily and cumulative number of distinct patterns entered.

    Each day is reduced to one HyperLogLog sketch, so the running union reads one row per day.
    """
    daily_sketches = (
        pattern_steps(ticks, scales)
        .groupBy("quote_day")
        .agg(
            count("*").alias("pattern_rows"),
            hll_sketch_agg("to_pattern", _HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("quote_day"))
    return daily_sketches.select(
        "quote_day",
        "pattern_rows",
        hll_sketch_estimate("sketch").alias("patterns_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("patterns_so_far"),
    )
