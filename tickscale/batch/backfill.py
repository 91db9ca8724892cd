"""Batch backfill of both published feeds from stored quotes or ticks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickscale import publishing
from tickscale.analytics.tracking import directional_changes
from tickscale.detection.scan import scan
from tickscale.detection.spans import TickOrderReport, after_new_prices
from tickscale.functions.clock import utc_date
from tickscale.operators.timeline import Timeline
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED
from tickscale.sources.quotes import validate_quotes
from tickscale.sources.screening import quarantine_invalid
from tickscale.sources.stored import replace_output
from tickscale.sources.tables import MESSAGE_COLUMNS
from tickscale.sources.ticks import get_valid_ticks

_QUOTE_FIELDS = ("instrument", "seq", "log_time", "ts", "price")


def _build_messages(
    quotes: DataFrame, scales: Sequence[float], event_feed: str | None
) -> DataFrame:
    # Writing one message per scale dominates the cost. Size the segments for that fan-out, so no
    # further shuffle is needed once rows have been multiplied by the number of scales.
    row_weight = max(len(scales), 2)
    timeline = Timeline.cut(
        quotes.select(*_QUOTE_FIELDS), ["instrument"], ["seq"], row_weight=row_weight
    )
    report = TickOrderReport(
        after_new_prices, f"{publishing.SPAN_SCHEMA}, ts timestamp"
    )
    chunks = scan(timeline, publishing.TRACKER, scales, report, report.packed_columns)
    return publishing.build_messages_by_tick(
        chunks, report, OVERSHOOT_FEED.name, event_feed
    )


def feed_messages(quotes: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Build the live application's messages for decoded quotes, adding `feed` and `quote_day`.

    A late quote is processed in arrival order, but its messages are dated by its quote time.
    """
    messages = _build_messages(quotes, scales, DCHANGE_FEED.name)
    partition_columns = messages.topic.alias("feed"), utc_date("ts").alias("quote_day")
    return messages.select(*MESSAGE_COLUMNS, *partition_columns)


def archived_state_messages(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Build state messages from a tick archive, using quote time as `log_time`."""
    quotes = get_valid_ticks(ticks).withColumn("log_time", ticks.ts)
    return _build_messages(quotes, scales, event_feed=None).select(*MESSAGE_COLUMNS)


def archived_event_messages(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Build directional-change messages from a tick archive, using quote time as `log_time`."""
    events = directional_changes(ticks, scales)
    return DCHANGE_FEED.encode(events.withColumnRenamed("ts", "log_time"))


def backfill(
    messages: DataFrame, scales: Sequence[float], output_dir: str, strict: bool = False
) -> DataFrame:
    """Write both feeds by day to `output_dir/feeds`, and invalid quotes to `output_dir/rejected`.

    With `strict`, an invalid quote fails the job and leaves the feeds unchanged. A rerun overwrites
    both tables, as described in `replace_output`. Returns the feeds as written.
    """
    quotes = quarantine_invalid(
        validate_quotes(messages), _QUOTE_FIELDS, output_dir, strict
    )
    return replace_output(
        feed_messages(quotes, scales), output_dir, "feeds", "feed", "quote_day"
    )
