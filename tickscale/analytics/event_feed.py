"""Analytics over the published directional-change event log."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickscale.functions.aggregates import direction_counts, latest_by, sql_columns
from tickscale.functions.clock import utc_date, utc_hour, utc_weekday
from tickscale.functions.series import parse_key_instrument
from tickscale.operators.timeline import Timeline
from tickscale.sources.feeds import DCHANGE_FEED, SERIES_KEY_COLUMNS

_EVENT_FIELDS = ("log_time", "direction", "prev_ext")


def latest_events(messages: DataFrame) -> DataFrame:
    """Return each series' latest event by `seq`, with the number of events it supersedes."""
    agg_exprs = [
        *latest_by("seq", "seq", *_EVENT_FIELDS),
        expr("count(*) - 1 AS superseded"),
    ]
    return DCHANGE_FEED.decode(messages).groupBy(*SERIES_KEY_COLUMNS).agg(*agg_exprs)


def _with_status(messages: DataFrame) -> Timeline:
    # Sort by content so that a resent message immediately follows its previous occurrence.
    sorted_by_content = DCHANGE_FEED.timeline(messages, order=(*_EVENT_FIELDS, "seq"))
    content = struct(*_EVENT_FIELDS)
    status_expr = """
        CASE WHEN is_resent THEN 'resent'
             WHEN direction = last_direction THEN 'same_direction'
             ELSE 'kept' END
    """
    return (
        sorted_by_content.with_previous(neighbour=content)
        .select(
            *SERIES_KEY_COLUMNS, content.eqNullSafe(col("neighbour")).alias("is_resent")
        )
        .reordered("seq")
        .with_previous(last_direction=expr("if(is_resent, NULL, direction)"))
        .select(*SERIES_KEY_COLUMNS, *_EVENT_FIELDS, expr(status_expr).alias("status"))
    )


def repair_events(messages: DataFrame) -> DataFrame:
    """Assign each event a `status` such that `kept` events alternate in direction.

    An event is `resent` if an earlier event in its series has the same timestamp and content.
    Among the remaining events, one that repeats the previous direction is `same_direction`, which
    can happen after a lost message.
    """
    return _with_status(messages).rows.select(*DCHANGE_FEED.columns, "status")


def kept_events(messages: DataFrame) -> DataFrame:
    """Return the repaired event history, containing only events with status `kept`."""
    return repair_events(messages).where("status = 'kept'").drop("status")


def instrument_timeline(messages: DataFrame) -> Timeline:
    """Build a per-instrument timeline of valid events at all scales, ordered by time, then scale."""
    keys = messages.select(parse_key_instrument(col("msg_key")).alias("instrument"))
    sort_cols = ("log_time", "scale", "seq")
    return Timeline.cut(
        kept_events(messages), ["instrument"], sort_cols, sized_by=keys, costly=True
    )


def _get_carryover_events(events: DataFrame) -> DataFrame:
    """For each segment, return the latest event per scale from the preceding segments."""
    last_events = events.groupBy(*SERIES_KEY_COLUMNS, "segment").agg(
        F.max(struct("log_time", "seq", "direction")).alias("event")
    )
    next_segment = lead("segment", 1, 0).over(
        Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("segment")
    )
    return (
        last_events.withColumn("until", next_segment)
        .where("segment < 0")
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "event.*",
            "explode(sequence(segment + 1, until)) AS segment",
        )
    )


def _count_finer_scales(segment: pa.Table) -> pa.Table:
    segment = segment.sort_by(
        [(name, "ascending") for name in ("scale", "log_time", "seq")]
    )
    scale, time, direction = (
        segment[c].to_numpy() for c in ("scale", "log_time", "direction")
    )
    finer_counts, agreeing_counts = np.zeros((2, len(time)), np.int32)
    lead_micros = np.zeros_like(time)
    scale_ends = np.flatnonzero(np.diff(scale)) + 1
    for start, end in zip([0, *scale_ends], scale_ends):
        latest_idx = start + np.searchsorted(time[start:end], time[end:], "right") - 1
        agrees = (latest_idx >= start) & (direction[latest_idx] == direction[end:])
        finer_counts[end:] += latest_idx >= start
        agreeing_counts[end:] += agrees
        lead_micros[end:] = np.maximum(
            lead_micros[end:], (time[end:] - time[latest_idx]) * agrees
        )
    metric_cols = {
        "finer_scales": finer_counts,
        "agreeing": agreeing_counts,
        "lead_micros": pa.array(lead_micros, mask=agreeing_counts == 0),
    }
    event_cols = {
        name: segment[name]
        for name in (*SERIES_KEY_COLUMNS, "seq", "log_time", "direction")
    }
    return pa.table(event_cols | metric_cols).filter(segment["is_own"])


def reversal_cascades(messages: DataFrame) -> DataFrame:
    """For each valid event, count the finer scales already in agreement and their max lead time."""
    timeline = instrument_timeline(messages).select("direction")
    events = timeline.rows.withColumn("is_own", lit(True))
    if timeline.is_split:
        carryover_events = _get_carryover_events(timeline.rows)
        events = events.unionByName(carryover_events.withColumn("is_own", lit(False)))
    schema = """
        instrument string, scale double, seq bigint, log_time bigint, direction int,
        finer_scales int, agreeing int, lead_micros bigint
    """
    return (
        timeline.grouped_by_segment(
            events.withColumn("log_time", unix_micros("log_time"))
        )
        .applyInArrow(_count_finer_scales, schema)
        .withColumn("log_time", timestamp_micros("log_time"))
    )


def daily_coastline(messages: DataFrame) -> DataFrame:
    """Sum the leg lengths between published turning points, per series and UTC day."""
    valid_events = (
        _with_status(messages)
        .where("status = 'kept'")
        .with_previous(start=col("prev_ext"))
    )
    length_expr = "100 * abs(prev_ext - start) / start"
    agg_exprs = sql_columns(
        legs="count(*)",
        coastline_pct=f"sum({length_expr})",
        longest_pct=f"max({length_expr})",
    )
    cumulative_window = Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("log_day")
    return (
        valid_events.rows.where("start IS NOT NULL")
        .groupBy(*SERIES_KEY_COLUMNS, utc_date("log_time").alias("log_day"))
        .agg(*agg_exprs)
        .withColumn(
            "running_coastline_pct", F.sum("coastline_pct").over(cumulative_window)
        )
    )


def weekly_seasonality(messages: DataFrame) -> DataFrame:
    """Count valid events per scale and hour of the week, with their share of the scale's total."""
    hour_of_week = utc_weekday("log_time").alias("week_day"), utc_hour(
        "log_time"
    ).alias("day_hour")
    event_count = col("upturns") + col("downturns")
    return (
        kept_events(messages)
        .groupBy("scale", *hour_of_week)
        .agg(*direction_counts(), count_distinct("instrument").alias("instruments"))
        .withColumn(
            "event_share",
            event_count / F.sum(event_count).over(Window.partitionBy("scale")),
        )
    )
