"""Conversion of tracker states to feed messages, shared by streaming jobs and backfills."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    posexplode,
    replace,
    struct,
    when,
)

from tickscale.detection.detectors import Tracker
from tickscale.detection.spans import ShortSpanReport, TickOrderReport
from tickscale.functions.series import series_key
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED

# A state is a directional change when its `seq` equals the `turn_seq` that started the trend.
TRACKER = Tracker(remember=["seq"])
SPAN_SCHEMA = """
    scale double, direction int, prev_ext double, ext double, turn_seq bigint,
    seq bigint, log_time timestamp, price double
"""


def with_message_key(spans: DataFrame) -> DataFrame:
    """Replace `instrument` with the series' `msg_key` in spans of changed states."""
    return spans.withColumn("msg_key", series_key(spans.instrument, spans.scale)).drop(
        "instrument"
    )


def build_state_messages(
    spans: DataFrame, report: ShortSpanReport, state_topic: str, event_topic: str | None
) -> DataFrame:
    """Explode keyed spans into one row per message, with `topic` and `msg_value`.

    If `event_topic` is set, directional changes are also routed to it. Messages within a span
    differ only in price, so the JSON prefix before the price is serialized once per span.
    """
    json_cols = {
        "opening": _build_message_prefix(),
        "event": when(expr("seq[0] = turn_seq"), DCHANGE_FEED.message_value()),
    }
    return _fan_out_to_topics(
        report.unfold(spans.withColumns(json_cols)), state_topic, event_topic
    )


def build_messages_by_tick(
    chunks: DataFrame,
    report: TickOrderReport,
    state_topic: str,
    event_topic: str | None,
) -> DataFrame:
    """Build the same messages as `build_state_messages` from scan chunks, grouped by tick."""

    def serialize_state(state: Column) -> Column:
        return struct(
            series_key(col("instrument"), state.scale).alias("msg_key"),
            _build_message_prefix(state).alias("opening"),
            (
                DCHANGE_FEED.message_value(source=state) if event_topic else lit("")
            ).alias("event"),
            state.turn_seq.alias("turn_seq"),
        )

    formatted = chunks.withColumn("price", col("price").cast("array<string>"))
    return _fan_out_to_topics(
        report.by_tick(formatted, serialize_state), state_topic, event_topic
    )


def _build_message_prefix(state: Column | None = None) -> Column:
    """Build the JSON prefix of a state message, up to the price value."""
    without_price = OVERSHOOT_FEED.message_value(omit="price", source=state)
    return replace(without_price, lit("}"), lit(',"price":'))


def _fan_out_to_topics(
    states: DataFrame, state_topic: str, event_topic: str | None
) -> DataFrame:
    topics = lit([state_topic])
    if event_topic is not None:
        both_topics = lit([state_topic, event_topic])
        topics = when(expr("seq = turn_seq"), both_topics).otherwise(topics)
    value = expr("if(copy_no = 0, concat(opening, price, '}'), event)")
    exploded = states.select("*", posexplode(topics).alias("copy_no", "topic"))
    return exploded.withColumn("msg_value", value)


def summarize_messages(
    messages: DataFrame, group_cols: Sequence[str], *counts: Column
) -> DataFrame:
    """Aggregate `counts` and the latest `seq`, direction and turning point per group and series.

    Only numeric columns are aggregated; a string aggregate would make Spark sort all the messages.
    """
    latest_aggs = (
        max_by(name, "seq").alias(f"last_{name}")
        for name in ("seq", "direction", "prev_ext")
    )
    passthrough_cols = messages.drop("seq", "msg_key", "msg_value").columns
    parsed = OVERSHOOT_FEED.contents(messages, *passthrough_cols)
    return parsed.groupBy(*group_cols, "series_key").agg(*counts, *latest_aggs)
