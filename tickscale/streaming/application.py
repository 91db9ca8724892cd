"""Streaming application that reads quotes and publishes trend states and directional changes."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickscale import publishing
from tickscale.detection.spans import ShortSpanReport, after_new_prices
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED
from tickscale.sources.quotes import validate_quotes
from tickscale.sources.screening import filter_valid, null_if_valid
from tickscale.sources.tables import MESSAGE_COLUMNS
from tickscale.sources.topics import Topics
from tickscale.streaming.jobs import StreamJob, Subscription
from tickscale.streaming.settings import StreamSettings
from tickscale.streaming.stateful import (
    QUARANTINE_COLUMNS,
    detect_direction_changes,
    scan_stream,
)


def publish_feeds(
    spark: SparkSession, settings: StreamSettings, output: Topics
) -> StreamJob:
    """Build the end-to-end job that publishes every changed trend state and directional change.

    A directional change is exactly a state that starts or reverses a series, so both feeds share
    one pass and one state store. Invalid quotes go to the reject topic unchanged. Out-of-order
    quotes go there without their payload, which is still available in the source.
    """
    quotes = Subscription(spark, settings, "feeds", settings.quote_topic)
    return _build_publishing_job(
        quotes, _build_tracker_messages(quotes, settings.event_topic), output
    )


def publish_states(
    spark: SparkSession, settings: StreamSettings, output: Topics
) -> StreamJob:
    """Build the first-stage job, which reads quotes and publishes every changed trend state."""
    quotes = Subscription(spark, settings, "states", settings.quote_topic)
    return _build_publishing_job(
        quotes, _build_tracker_messages(quotes, event_topic=None), output
    )


def publish_flips(
    spark: SparkSession, settings: StreamSettings, output: Topics
) -> StreamJob:
    """Build the second-stage job, which reads trend states and publishes directional changes."""
    states = Subscription(spark, settings, "flips", settings.state_topic)
    validated = OVERSHOOT_FEED.screen(states.messages).withColumn(
        "msg_value", null_if_valid("msg_value")
    )
    detector_input = validated.select(
        *MESSAGE_COLUMNS, "reason", "scale", "direction", "prev_ext"
    )
    output_cols = {
        "msg_value": _when_valid(DCHANGE_FEED.message_value(), col("msg_value")),
        "topic": lit(settings.event_topic),
    }
    records = detect_direction_changes(detector_input, settings.key_splits).withColumns(
        output_cols
    )
    return _build_publishing_job(states, records, output)


def _build_tracker_messages(quotes: Subscription, event_topic: str | None) -> DataFrame:
    settings = quotes.settings
    ticks = validate_quotes(quotes.messages).select(
        "instrument",
        "seq",
        "log_time",
        "price",
        null_if_valid("msg_key"),
        null_if_valid("msg_value"),
        "reason",
    )
    report = ShortSpanReport(after_new_prices, publishing.SPAN_SCHEMA)
    scan_output = scan_stream(
        ticks, publishing.TRACKER, settings, report, report.packed_columns
    )
    spans = publishing.with_message_key(scan_output)
    messages = publishing.build_state_messages(
        spans, report, settings.state_topic, event_topic
    )
    output_cols = {
        name: _when_valid(col(name), col(fallback))
        for fallback, name in QUARANTINE_COLUMNS.items()
    }
    return messages.withColumns(output_cols)


def _when_valid(value: Column, otherwise: Column) -> Column:
    return when(col("reason").isNull(), value).otherwise(otherwise)


def _build_publishing_job(
    subscription: Subscription, records: DataFrame, output: Topics
) -> StreamJob:
    spark = subscription.spark
    settings = subscription.settings
    if settings.strict:
        records = filter_valid(records, strict=True)
    topic = _when_valid(col("topic"), lit(settings.reject_topic)).alias("topic")
    return StreamJob(
        subscription,
        output.publisher(records.select(*MESSAGE_COLUMNS, "reason", topic)),
        result=partial(output.read, spark, settings.state_topic, settings.event_topic),
        last_written=partial(output.last_batch, spark),
    )
