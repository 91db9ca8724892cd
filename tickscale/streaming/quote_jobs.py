"""Additional streaming jobs that consume the quote topic."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from tickscale.analytics import classic, tracking
from tickscale.detection.detectors import Detector, MagnitudeTracker, Tracker
from tickscale.detection.tasks import Report
from tickscale.detection.trace import Arrays, Selection, Trace
from tickscale.functions.aggregates import sql_columns
from tickscale.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    period_start,
    utc_date,
)
from tickscale.sources.feeds import SERIES_KEY_COLUMNS
from tickscale.sources.quotes import validate_quotes
from tickscale.sources.screening import filter_valid, null_if_valid
from tickscale.sources.stored import KeyedTable
from tickscale.sources.ticks import TICK_COLUMNS
from tickscale.streaming.jobs import (
    StreamJob,
    Subscription,
    create_append_job,
    create_upsert_job,
)
from tickscale.streaming.settings import StreamSettings
from tickscale.streaming.stateful import (
    enforce_out_of_order_policy,
    deduplicate_stream,
    scan_stream,
)

SAVED_STATE_SCHEMA = (
    "instrument string, scale double, direction int, prev_ext double, ext double"
)


def _subscribe_to_quotes(
    spark: SparkSession, settings: StreamSettings, job_name: str
) -> Subscription:
    return Subscription(spark, settings, job_name, settings.quote_topic)


def _run_detector(
    subscription: Subscription,
    detector: Detector,
    report: Report,
    output_ddl: str,
    initial_state_df: DataFrame | None = None,
) -> DataFrame:
    settings = subscription.settings
    valid_df = filter_valid(validate_quotes(subscription.messages), settings.strict)
    ticks_df = valid_df.select("instrument", "seq", "ts", "price", "reason")
    output_df = scan_stream(
        ticks_df, detector, settings, report, output_ddl, saved=initial_state_df
    )
    return enforce_out_of_order_policy(output_df, settings)


def archive_quotes(
    spark: SparkSession, settings: StreamSettings, folder: str
) -> StreamJob:
    """Archive deduplicated messages by day, under `kind=tick` (decoded) or `kind=rejected`.

    The date partition comes from `ts` for valid quotes and from `log_time` for rejected ones.
    """
    subscription = _subscribe_to_quotes(spark, settings, "archive")
    is_decoded = col("reason").isNull().alias("is_decoded")
    validated_df = validate_quotes(subscription.messages).select(
        *TICK_COLUMNS,
        "partition",
        "log_time",
        null_if_valid("msg_value"),
        "reason",
        is_decoded,
    )
    deduplicated_df = deduplicate_stream(
        validated_df, ["instrument", "partition"], settings.key_splits
    )
    if settings.strict:
        deduplicated_df = filter_valid(deduplicated_df, strict=True)
    partition_columns = {
        "kind": expr("if(reason IS NULL, 'tick', 'rejected')"),
        "quote_day": utc_date(expr("if(reason IS NULL, ts, log_time)")),
    }
    output_df = deduplicated_df.drop("partition").withColumn(
        "ts", expr("if(is_decoded, ts, NULL)")
    )
    job = create_append_job(
        subscription,
        output_df.drop("is_decoded").withColumns(partition_columns),
        folder,
        *partition_columns,
    )
    columns = (*TICK_COLUMNS, "quote_day")
    return job.with_view(lambda df: df.where("kind = 'tick'").select(*columns))


def append_directional_changes(
    spark: SparkSession,
    settings: StreamSettings,
    folder: str,
    saved_states: str | None = None,
) -> StreamJob:
    """Append the tracker's directional changes to a folder as typed rows.

    `saved_states` is the path to a Parquet folder of series states, such as the archive's latest
    states. Those series resume from their saved state instead of starting from scratch.
    """
    initial_state_df = None
    if saved_states is not None:
        initial_state_df = spark.readStream.schema(SAVED_STATE_SCHEMA).parquet(
            saved_states
        )
    subscription = _subscribe_to_quotes(spark, settings, "directional-changes")
    events_df = _run_detector(
        subscription,
        Tracker(),
        Trace.directional_changes,
        tracking.EVENT_COLUMNS,
        initial_state_df,
    )
    return create_append_job(subscription, events_df, folder)


def append_classic_events(
    spark: SparkSession, settings: StreamSettings, folder: str
) -> StreamJob:
    """Append the classic detector's reversals to a folder, each with its turning point."""
    subscription = _subscribe_to_quotes(spark, settings, "classic-events")
    events_df = _run_detector(
        subscription, classic.EVENT_DETECTOR, Trace.reversals, classic.EVENT_COLUMNS
    )
    return create_append_job(
        subscription, events_df.withColumnsRenamed(classic.EVENT_COLUMN_RENAMES), folder
    )


def append_magnitude_alerts(
    spark: SparkSession,
    settings: StreamSettings,
    folder: str,
    scale_multiple: float = 3.0,
) -> StreamJob:
    """Append one alert per trend, when its magnitude first reaches `scale_multiple` times its scale."""

    def select_threshold_crossings(trace: Trace) -> Selection:
        meets_threshold = trace.states["max_os"] >= scale_multiple
        is_crossing = meets_threshold & ~np.roll(meets_threshold, 1)
        is_crossing[trace.heads] = False
        alerts = trace.caused(np.flatnonzero(is_crossing))
        return alerts.with_columns(trend_seq=alerts["turn_seq"])

    if scale_multiple <= 1:
        raise ValueError(
            "every trend starts at one scale, so the multiple must be above 1"
        )
    output_ddl = """
        scale double, seq bigint, ts timestamp, trend_seq bigint,
        direction int, prev_ext double, max_os double
    """
    subscription = _subscribe_to_quotes(spark, settings, "magnitude-alerts")
    alerts_df = _run_detector(
        subscription,
        MagnitudeTracker(remember=["seq"]),
        select_threshold_crossings,
        output_ddl,
    )
    return create_append_job(subscription, alerts_df, folder)


def maintain_state_table(
    spark: SparkSession, settings: StreamSettings, folder: str
) -> StreamJob:
    """Maintain a table of each series' trend state as of its instrument's latest quote."""
    subscription = _subscribe_to_quotes(spark, settings, "state-table")
    states_df = _run_detector(
        subscription, Tracker(), Trace.final_states, tracking.STATE_COLUMNS
    )
    return create_upsert_job(
        subscription, states_df, KeyedTable(spark, folder, SERIES_KEY_COLUMNS)
    )


def _get_reversal_ticks(counting_scale: float, trace: Trace) -> Arrays:
    """Return the ticks that trigger a reversal in a scale band, with per-tick counts.

    The band containing `counting_scale` returns every tick, so each quote is counted once.
    """
    reversals = trace.reversals()
    is_upturn = reversals["direction"] > 0
    counts = {
        "quotes": np.full(
            trace.tick_count, int(counting_scale in trace.entry["scale"])
        ),
        "upturns": np.bincount(reversals.at[is_upturn], minlength=trace.tick_count),
        "downturns": np.bincount(reversals.at[~is_upturn], minlength=trace.tick_count),
    }
    has_counts = sum(counts.values()) > 0
    return {name: values[has_counts] for name, values in (trace.ticks | counts).items()}


def maintain_bars(
    spark: SparkSession,
    settings: StreamSettings,
    folder: str,
    bar_duration: int = 5 * MINUTE,
) -> StreamJob:
    """Maintain a table of OHLC bars with reversal counts across all scales.

    Each quote becomes a partial bar that is merged into the stored one. A late quote therefore
    updates its bar, however old, and no bars are held in streaming state.
    """
    output_ddl = """
        seq bigint, ts timestamp, price double, quotes bigint, upturns bigint, downturns bigint
    """
    subscription = _subscribe_to_quotes(spark, settings, "bars")
    report = partial(_get_reversal_ticks, max(settings.scales, default=0))
    ohlc_columns = sql_columns(
        opening="struct(ts, seq, price)",
        closing="struct(ts, seq, price)",
        high_price="price",
        low_price="price",
    )
    bar_start = period_start("ts", bar_duration).alias("bar_start")
    ticks_df = _run_detector(subscription, Tracker(), report, output_ddl)
    bars = ticks_df.select(
        "instrument", bar_start, "quotes", *ohlc_columns, "upturns", "downturns"
    )
    merge_aggs = sql_columns(
        quotes="sum(quotes)",
        opening="min(opening)",
        high_price="max(high_price)",
        low_price="min(low_price)",
        closing="max(closing)",
        upturns="sum(upturns)",
        downturns="sum(downturns)",
    )
    table = KeyedTable(spark, folder, ("instrument", "bar_start"), merge_aggs)
    return create_upsert_job(subscription, bars, table).with_view(_with_open_and_close)


def _with_open_and_close(bars: DataFrame) -> DataFrame:
    prices_df = bars.withColumns(
        {"opening": bars.opening.price, "closing": bars.closing.price}
    )
    return prices_df.withColumnsRenamed(
        {"opening": "open_price", "closing": "close_price"}
    )


def monitor_feed_health(
    spark: SparkSession,
    settings: StreamSettings,
    folder: str,
    late_threshold: int = SECOND,
) -> StreamJob:
    """Maintain metrics per hour of `log_time` for volume, invalid and crossed quotes, and delay."""
    subscription = _subscribe_to_quotes(spark, settings, "feed-health")
    quality_df = validate_quotes(subscription.messages).select(
        "msg_key",
        "partition",
        "seq",
        period_start("log_time", HOUR).alias("hour_start"),
        zeroifnull(micros_between("ts", "log_time")).alias("delay"),
        *sql_columns(
            is_good="reason IS NULL", is_crossed="reason IS NULL AND bid > ask"
        ),
    )
    metric_columns = sql_columns(
        messages="1L",
        bad="bigint(NOT is_good)",
        crossed="bigint(is_crossed)",
        late=f"bigint(is_good AND delay > {late_threshold})",
        max_delay_micros="if(is_good, delay, NULL)",
    )
    count_aggs = (
        F.sum(name).alias(name) for name in ("messages", "bad", "crossed", "late")
    )
    merge_aggs = [*count_aggs, F.max("max_delay_micros").alias("max_delay_micros")]
    table = KeyedTable(spark, folder, ["hour_start"], merge_aggs)
    # Clear `reason` so invalid messages are counted rather than rejected. The deduplication key
    # includes `partition` because messages without a key can come from any partition.
    unflagged_df = quality_df.withColumn("reason", lit(None).cast("string"))
    deduplicated_df = deduplicate_stream(
        unflagged_df, ["msg_key", "partition"], settings.key_splits
    )
    return create_upsert_job(
        subscription,
        enforce_out_of_order_policy(deduplicated_df, settings).select(
            "hour_start", *metric_columns
        ),
        table,
    )
