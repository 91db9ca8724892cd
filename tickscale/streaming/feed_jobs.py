"""Streaming jobs that consume the state topic or the directional change topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    expr,
    lag,
    map_from_arrays,
    try_element_at,
    window,
)

from tickscale.functions.aggregates import direction_counts, latest_by, sql_columns
from tickscale.functions.clock import HOUR, MINUTE, micros_between, period_index
from tickscale.functions.series import scale_array
from tickscale.sources.feeds import (
    DCHANGE_FEED,
    OVERSHOOT_FEED,
    SERIES_KEY_COLUMNS,
    Feed,
)
from tickscale.sources.screening import filter_valid
from tickscale.sources.stored import KeyedTable
from tickscale.streaming.jobs import (
    StreamJob,
    Subscription,
    create_append_job,
    create_upsert_job,
)
from tickscale.streaming.settings import StreamSettings
from tickscale.streaming.stateful import (
    enforce_out_of_order_policy,
    detect_direction_changes,
)


def _build_latest_table(spark: SparkSession, folder: str, feed: Feed) -> KeyedTable:
    """Build a table that keeps the message with the highest `seq` for each series."""
    return KeyedTable(
        spark,
        folder,
        SERIES_KEY_COLUMNS,
        latest_by("seq", *feed.columns[len(SERIES_KEY_COLUMNS) :]),
    )


def maintain_flip_table(
    spark: SparkSession, settings: StreamSettings, folder: str
) -> StreamJob:
    """Maintain a table of the latest directional change per series, derived from the state topic."""
    subscription = Subscription(spark, settings, "flip-table", settings.state_topic)
    valid_df = filter_valid(
        OVERSHOOT_FEED.screen(subscription.messages), settings.strict
    )
    states_df = valid_df.select("msg_key", "reason", *DCHANGE_FEED.columns)
    changes_df = enforce_out_of_order_policy(
        detect_direction_changes(states_df, settings.key_splits), settings
    ).drop("msg_key")
    return create_upsert_job(
        subscription, changes_df, _build_latest_table(spark, folder, DCHANGE_FEED)
    )


def _aggregate_trend_board(states_df: DataFrame) -> DataFrame:
    return states_df.groupBy("instrument").agg(
        *sql_columns(
            up_scales="int(count_if(direction = 1))",
            down_scales="int(count_if(direction = -1))",
            largest_up="max(scale) FILTER (WHERE direction = 1)",
            largest_down="max(scale) FILTER (WHERE direction = -1)",
            stale_scales="int(count_if((price - prev_ext) * direction <= 0))",
            updated_at="max(log_time)",
        )
    )


class _TrendBoardTable(KeyedTable):
    """One row per instrument, aggregated from a backing table of the latest state per series."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/board", ["instrument"])
        self._series = _build_latest_table(spark, f"{folder}/series", OVERSHOOT_FEED)

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        self._series.upsert(df, batch_id)
        changed_instruments_df = self._series.changed_by(batch_id).select("instrument")
        affected_series_df = self._series.read().join(
            changed_instruments_df, "instrument", "left_semi"
        )
        return super().upsert(affected_series_df, batch_id)

    def folded(self, df: DataFrame) -> DataFrame:
        return _aggregate_trend_board(df)


def maintain_trend_board(
    spark: SparkSession, settings: StreamSettings, folder: str
) -> StreamJob:
    """Maintain per-instrument counts of the scales that are trending up, trending down or stale.

    Each batch updates only the instruments it contains. Message order does not affect the result.
    """
    subscription = Subscription(spark, settings, "trend-board", settings.state_topic)
    valid_df = OVERSHOOT_FEED.valid(subscription.messages, settings.strict)
    return create_upsert_job(subscription, valid_df, _TrendBoardTable(spark, folder))


def _read_events(subscription: Subscription) -> DataFrame:
    """Read valid events, dropping `seq` so that resent events can be deduplicated."""
    return DCHANGE_FEED.valid(subscription.messages, subscription.settings.strict).drop(
        "seq"
    )


def maintain_reversal_counts(
    spark: SparkSession,
    settings: StreamSettings,
    folder: str,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamJob:
    """Maintain distinct reversal counts per instrument over sliding windows of `log_time`."""
    subscription = Subscription(
        spark, settings, "reversal-counts", settings.event_topic
    )
    counts_df = (
        _read_events(subscription)
        .dropDuplicates()
        .groupBy(
            "instrument", window("log_time", length, slide).start.alias("window_start")
        )
        .agg(*direction_counts(), F.max("scale").alias("largest_scale"))
    )
    table = KeyedTable(spark, folder, ("instrument", "window_start"))
    return create_upsert_job(
        subscription, counts_df, table, "update"
    ).with_state_on_disk()


def maintain_reversal_bursts(
    spark: SparkSession,
    settings: StreamSettings,
    folder: str,
    max_gap: int = 15 * MINUTE,
) -> StreamJob:
    """Sessionize each instrument's distinct reversals into bursts, split at gaps above `max_gap`.

    All events in a time slot of length `max_gap` belong to the same burst, so the stream stores
    per-slot aggregates and the result view merges them. A late event updates only its own slot but
    can merge two bursts; a session window would have to rewrite every burst in each batch for that.
    """

    def merge_slots_into_bursts(slots_df: DataFrame) -> DataFrame:
        slot_window = Window.partitionBy("instrument").orderBy("slot")
        gap = micros_between(lag("last_time").over(slot_window), "first_time")
        burst_aggs = sql_columns(
            first_time="min(first_time)",
            last_time="max(last_time)",
            event_count="sum(event_count)",
            net_direction="sum(net_direction)",
            largest_scale="max(largest_scale)",
        )
        return (
            slots_df.withColumn("starts_burst", gap > max_gap)
            .withColumn("burst_no", count_if("starts_burst").over(slot_window))
            .groupBy("instrument", "burst_no")
            .agg(*burst_aggs)
            .drop("burst_no")
        )

    slot_aggs = sql_columns(
        first_time="min(log_time)",
        last_time="max(log_time)",
        event_count="count(*)",
        net_direction="sum(direction)",
        largest_scale="max(scale)",
    )
    slot = period_index("log_time", max_gap).alias("slot")
    subscription = Subscription(
        spark, settings, "reversal-bursts", settings.event_topic
    )
    slots_df = (
        _read_events(subscription)
        .dropDuplicates()
        .groupBy("instrument", slot)
        .agg(*slot_aggs)
    )
    job = create_upsert_job(
        subscription,
        slots_df,
        KeyedTable(spark, folder, ("instrument", "slot")),
        "update",
    )
    return job.with_state_on_disk().with_view(merge_slots_into_bursts)


def append_confirmations(
    spark: SparkSession, settings: StreamSettings, folder: str, max_delay: int = HOUR
) -> StreamJob:
    """Append a row when the next larger scale confirms a reversal's direction within `max_delay`.

    The self-join key includes a time slot as well as the series, so an event is matched only
    against its own slot and the next one, regardless of which side arrives first.
    """
    scales = sorted(settings.scales)
    next_scale_map = map_from_arrays(scale_array(scales[:-1]), scale_array(scales[1:]))
    subscription = Subscription(spark, settings, "confirmations", settings.event_topic)
    events_df = (
        _read_events(subscription)
        .where(array_contains(scale_array(scales), col("scale")))
        .drop("prev_ext")
        .dropDuplicates()
        .withColumn("slot", period_index("log_time", max_delay))
    )
    exploded_df = events_df.withColumn("slot", expr("explode(array(slot, slot + 1))"))
    candidates_df = exploded_df.withColumn(
        "confirm_scale", try_element_at(next_scale_map, "scale")
    )
    confirming_df = events_df.withColumnsRenamed(
        {"scale": "confirm_scale", "log_time": "confirm_time"}
    )
    confirmed_df = (
        candidates_df.join(
            confirming_df, ["instrument", "direction", "confirm_scale", "slot"]
        )
        .where(micros_between("log_time", "confirm_time").between(0, max_delay))
        .select(
            *SERIES_KEY_COLUMNS,
            "direction",
            "log_time",
            "confirm_time",
            "confirm_scale",
        )
    )
    return create_append_job(subscription, confirmed_df, folder).with_state_on_disk()
