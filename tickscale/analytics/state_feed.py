"""Analyses of the published log of trend states."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lead,
    least,
    struct,
    timestamp_micros,
    when,
)

from tickscale.functions.aggregates import latest_by, sql_columns
from tickscale.functions.clock import HOUR, MILLISECOND, period_index, period_start
from tickscale.functions.series import series_key
from tickscale.operators.timeline import Timeline
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED, SERIES_KEY_COLUMNS

_STATE_FIELDS = ("direction", "prev_ext", "ext", "price")


def last_published_states(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest valid state per series, by `seq`, from a stored log or a stream."""
    latest_columns = latest_by("seq", "seq", "log_time", *_STATE_FIELDS)
    return (
        OVERSHOOT_FEED.valid(messages, strict)
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(*latest_columns)
    )


def _with_flips(messages: DataFrame) -> Timeline:
    states = OVERSHOOT_FEED.timeline(messages).with_previous(was=col("direction"))
    return states.with_columns(is_flip=expr("direction IS DISTINCT FROM was"))


def direction_flips(messages: DataFrame) -> DataFrame:
    """Derive directional changes from a state log: each series' first state and every reversal."""
    return _with_flips(messages).rows.where("is_flip").select(*DCHANGE_FEED.columns)


def _build_series_timeline(states: DataFrame) -> Timeline:
    """Deduplicate stored, decoded states into a timeline with the previous direction as `was`."""
    keyed_states = states.withColumn(
        "series", series_key(col("instrument"), col("scale"))
    )
    return (
        Timeline.cut(keyed_states, ["series"], ["seq"])
        .distinct()
        .with_previous(was=col("direction"))
    )


def get_trend_boundaries(states: DataFrame) -> DataFrame:
    """Return the first and last decoded state of each same-direction run in a series."""
    with_neighbours = (
        _build_series_timeline(states).with_next(next=col("direction")).rows
    )
    return with_neighbours.where(
        "NOT (direction <=> was AND direction <=> next)"
    ).select(*states.columns)


def reconcile(states: DataFrame, events: DataFrame) -> DataFrame:
    """Find changes with fewer (`lost`) or more (`spurious`) decoded events than the states imply.

    Changes are matched on series, `log_time`, direction and turning point, since the offsets of
    the two logs are unrelated. Exact duplicates count once, but a resent message counts again.
    """
    change_keys = (*SERIES_KEY_COLUMNS, "log_time", "direction", "prev_ext")
    implied_changes = _build_series_timeline(states).rows.where(
        "direction IS DISTINCT FROM was"
    )
    counts = sql_columns(
        implied="count_if(is_implied)", published="count_if(NOT is_implied)"
    )
    return (
        implied_changes.selectExpr(*change_keys, "true AS is_implied")
        .union(events.distinct().selectExpr(*change_keys, "false"))
        .groupBy(*change_keys)
        .agg(*counts)
        .where("implied <> published")
        .withColumn("finding", expr("if(published < implied, 'lost', 'spurious')"))
    )


def states_with_latest_flip(messages: DataFrame) -> DataFrame:
    """Forward-fill the `seq` and turning point of the latest direction change onto every state."""
    flip = when(col("is_flip"), struct("seq", "prev_ext"))
    flip_columns = sql_columns(flip_seq="flip.seq", held_prev_ext="flip.prev_ext")
    filled_states = _with_flips(messages).with_latest(flip=flip)
    return filled_states.rows.select(
        *SERIES_KEY_COLUMNS, "seq", "direction", "is_flip", *flip_columns
    )


def audit_states(messages: DataFrame) -> DataFrame:
    """Count inconsistencies between consecutive states in each series.

    `broken_flips` counts reversals that do not start from the previous extremum, `lost_flips`
    counts new turning points without a direction change, and `ext_retreats` counts moves of the
    extremum against the trend.
    """
    same_trend = "direction = was.direction AND prev_ext = was.prev_ext"
    audit_metrics = sql_columns(
        messages="count(*)",
        unchanged=f"count_if({same_trend} AND ext = was.ext AND price = was.price)",
        flips="count_if(direction <> was.direction)",
        broken_flips="count_if(direction <> was.direction AND prev_ext <> was.ext)",
        lost_flips="count_if(direction = was.direction AND prev_ext <> was.prev_ext)",
        ext_retreats=f"count_if({same_trend} AND (ext - was.ext) * direction < 0)",
        clock_steps_back="count_if(log_time < was.log_time)",
    )
    states = OVERSHOOT_FEED.timeline(messages).with_previous(
        was=struct("log_time", *_STATE_FIELDS)
    )
    return states.rows.groupBy(*SERIES_KEY_COLUMNS).agg(*audit_metrics)


def conflate_states(
    messages: DataFrame, interval: int = 250 * MILLISECOND
) -> DataFrame:
    """Keep each series' last state per window of `interval` microseconds, for slow consumers."""
    return (
        OVERSHOOT_FEED.decode(messages)
        .groupBy(
            *SERIES_KEY_COLUMNS,
            period_start("log_time", interval).alias("interval_start"),
        )
        .agg(*latest_by("seq", "seq", *_STATE_FIELDS), count("*").alias("merged"))
    )


def hourly_snapshots(messages: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Return each series' state as of just before every full hour, excluding stale states.

    Each hour is reduced to its last state, which is forward-filled until the next state or for
    at most `max_age_hours`.
    """
    hourly_states = (
        OVERSHOOT_FEED.valid(messages)
        .groupBy(*SERIES_KEY_COLUMNS, period_index("log_time", HOUR).alias("hour"))
        .agg(F.max(struct("log_time", "seq", *_STATE_FIELDS)).alias("state"))
    )
    hour = col("hour")
    next_hour = lead(hour).over(Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy(hour))
    return (
        hourly_states.withColumn("last_shown", least(next_hour, hour + max_age_hours))
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "state.*",
            "explode(sequence(hour + 1, last_shown)) AS shown",
        )
        .withColumn("as_of", timestamp_micros(col("shown") * HOUR))
        .select(*SERIES_KEY_COLUMNS, "as_of", "seq", "log_time", *_STATE_FIELDS)
    )
