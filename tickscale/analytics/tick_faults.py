"""Data quality issues in the tick archive and their effect on directional changes."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lag, struct

from tickscale.analytics.tracking import directional_changes
from tickscale.detection.detectors import Tracker
from tickscale.detection.scan import scan
from tickscale.detection.trace import Arrays, Trace
from tickscale.functions.aggregates import sql_columns
from tickscale.functions.clock import HOUR, micros_between, period_index
from tickscale.functions.prices import percent_change
from tickscale.functions.series import scale_array
from tickscale.sources.ticks import build_tick_timeline, get_valid_ticks

# A spike is a price above both its neighbours, or below both, by more than these factors.
SPIKE_UPPER_RATIO = 1.01
SPIKE_LOWER_RATIO = 0.99


def late_quote_corrections(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return the directional changes `removed`, `added` or `changed` by ordering on quote time."""

    def detect_events(prefix: str, *order_by: str) -> DataFrame:
        value_columns = (
            f"{name} AS {prefix}_{name}" for name in ("direction", "prev_ext")
        )
        return directional_changes(ticks, scales, order_by).selectExpr(
            *join_keys, *value_columns
        )

    join_keys = ["instrument", "scale", "seq"]
    joined = detect_events("old", "seq").join(
        detect_events("new", "ts", "seq"), join_keys, "full"
    )
    change_kind = """
        CASE WHEN new_direction IS NULL THEN 'removed'
             WHEN old_direction IS NULL THEN 'added'
             WHEN old_direction <> new_direction OR old_prev_ext <> new_prev_ext THEN 'changed'
        END AS change_kind
    """
    compared = joined.selectExpr(
        *join_keys, change_kind, *joined.drop(*join_keys).columns
    )
    return compared.where("change_kind IS NOT NULL")


def _find_price_jumps(trace: Trace) -> Arrays:
    """Return the ticks that move far enough from the previous price to start or end a spike."""
    price = trace.ticks["price"]
    prev_price = trace.previous("price")
    low = np.minimum(price, prev_price)
    high = np.maximum(price, prev_price)
    jump_indices = np.flatnonzero(
        (prev_price > 0)
        & ((high > SPIKE_UPPER_RATIO * low) | (low < SPIKE_LOWER_RATIO * high))
    )
    reversals = np.bincount(trace.at[trace.turns], minlength=trace.tick_count)
    columns = trace.ticks | {"price_before": prev_price, "reversals": reversals}
    return {name: values[jump_indices] for name, values in columns.items()}


def price_spikes(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Find single-tick spikes, with reversal counts over all scales on the spike and next tick."""
    schema = """
        tick_no bigint, seq bigint, ts timestamp, price double, price_before double, reversals int
    """
    jumps = scan(
        build_tick_timeline(ticks).select("ts", "price"),
        Tracker(),
        scales,
        _find_price_jumps,
        schema,
    )
    spike_filter = "FILTER (WHERE tick_no = spike_no)"
    next_tick_filter = "FILTER (WHERE tick_no > spike_no)"
    aggregations = sql_columns(
        seq=f"max(seq) {spike_filter}",
        ts=f"max(ts) {spike_filter}",
        price=f"max(price) {spike_filter}",
        price_before=f"max(price_before) {spike_filter}",
        price_after=f"max(price) {next_tick_filter}",
        reversals_on=f"max(reversals) {spike_filter}",
        reversals_after=f"max(reversals) {next_tick_filter}",
    )
    is_spike = f"""
        price_after IS NOT NULL AND (
            price > {SPIKE_UPPER_RATIO}D * greatest(price_before, price_after)
            OR price < {SPIKE_LOWER_RATIO}D * least(price_before, price_after))
    """
    return (
        jumps.selectExpr("*", "explode(array(tick_no - 1, tick_no)) AS spike_no")
        .groupBy("instrument", "spike_no")
        .agg(*aggregations)
        .where(is_spike)
        .drop("spike_no")
    )


def quote_gaps(
    ticks: DataFrame, scales: Sequence[float], threshold_micros: int = HOUR
) -> DataFrame:
    """Find gaps longer than `threshold_micros`, with the price jump and how many scales it exceeds.

    Such a gap cannot lie within one period of that length, so each period is first reduced to
    its opening and closing tick, and only those are sorted.
    """
    tick = struct("ts", "seq", "price")
    periods = (
        get_valid_ticks(ticks)
        .groupBy("instrument", period_index("ts", threshold_micros).alias("period"))
        .agg(F.min(tick).alias("opening"), F.max(tick).alias("closing"))
    )
    prev_close = lag("closing").over(Window.partitionBy("instrument").orderBy("period"))
    jump_pct = percent_change(col("before.price"), col("opening.price"))
    exceeded_scales = F.filter(
        scale_array(scales), lambda scale: scale < F.abs(jump_pct)
    )
    return (
        periods.withColumn("before", prev_close)
        .where(micros_between("before.ts", "opening.ts") > threshold_micros)
        .select(
            "instrument",
            *sql_columns(gap_start="before.ts", gap_end="opening.ts"),
            jump_pct.alias("jump_pct"),
            array_size(exceeded_scales).alias("scales_jumped"),
        )
    )
