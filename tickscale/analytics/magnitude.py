"""Trend magnitudes, in multiples of the scale, as measured by the magnitude tracker."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tickscale.analytics.tracking import states_per_tick
from tickscale.detection.detectors import MagnitudeTracker
from tickscale.detection.scan import scan
from tickscale.detection.spans import SpanReport, after_every_tick
from tickscale.detection.trace import Selection, Trace
from tickscale.functions.prices import scaled_move
from tickscale.sources.ticks import build_tick_timeline


def magnitude_states(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return the trend's largest move (`max_os`) and retracement (`ext_dist`) after each tick."""
    schema = """
        scale double, seq bigint, ts timestamp, direction int,
        prev_ext double, ext double, max_os double, price double
    """
    report = SpanReport(after_every_tick, schema)
    states = states_per_tick(ticks, MagnitudeTracker(), scales, report)
    retracement = F.abs(scaled_move(states.ext, states.price, states.scale))
    return states.withColumn("ext_dist", retracement).drop("price")


def _select_trend_end_states(trace: Trace) -> Selection:
    """Select each trend's last state. A completed trend ends one tick before the reversal."""
    trends = trace.and_final_states(trace.finished_trends())
    return trends.with_columns(
        first_seq=trends["turn_seq"],
        last_seq=np.where(
            trends["is_final"], trends["seq"], trace.previous("seq")[trends.at]
        ),
        tick_count=trends["tick_no"] - trends["turn_tick_no"] + trends["is_final"],
    )


def largest_trends(
    ticks: DataFrame, scales: Sequence[float], top_n: int = 20
) -> DataFrame:
    """Return the `top_n` trends by `max_os` per scale, across all instruments, ranked from 1.

    Spark applies the limit within each task first, so few rows reach a scale's final ranking.
    """
    schema = """
        scale double, first_seq bigint, last_seq bigint, tick_count bigint,
        direction int, max_os double
    """
    detector = MagnitudeTracker(remember=("seq", "tick_no"))
    trends = scan(
        build_tick_timeline(ticks).select("price"),
        detector,
        scales,
        _select_trend_end_states,
        schema,
    )
    rank_window = Window.partitionBy("scale").orderBy(
        desc("max_os"), "instrument", "first_seq"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked = trends.select("scale", rank, *trends.drop("scale").columns)
    return ranked.where(col("place") <= top_n)
