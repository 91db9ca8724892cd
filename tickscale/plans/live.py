"""Queries that replay a stored log through a streaming job in two or more micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tickscale.analytics.tracking import latest_states
from tickscale.folders import Folder
from tickscale.functions.aggregates import sql_columns
from tickscale.publishing import summarize_messages
from tickscale.scratch import materialize, new_scratch_path
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED
from tickscale.sources.tables import MarketData, get_seq_range
from tickscale.sources.topics import EVENT_TOPIC, FolderTopics, KafkaTopics
from tickscale.streaming import application, feed_jobs, quote_jobs
from tickscale.streaming.jobs import StreamJob
from tickscale.streaming.replay import ReplaySource
from tickscale.streaming.settings import StreamSettings

BROKER_SETTING = "spark.tickscale.bootstrapServers"


def _replay_to_result(
    make_job: Callable[..., StreamJob], log: DataFrame, min_batches: int = 2, **options
) -> DataFrame:
    """Play a log through a job that writes to a folder, and return the job's result."""
    spark = log.sparkSession
    replay = ReplaySource(spark)
    job = make_job(spark, replay.settings(**options), new_scratch_path(spark, "output"))
    return replay.play(log, job, min_batches)


def _replay_to_messages(
    make_job: Callable[..., StreamJob], log: DataFrame, **options
) -> DataFrame:
    """Replay a log through a job that publishes to topics, and return all published messages."""

    def make_folder_job(
        spark: SparkSession, settings: StreamSettings, path: str
    ) -> StreamJob:
        return make_job(spark, settings, FolderTopics(path))

    return _replay_to_result(make_folder_job, log, **options)


def _feed_name() -> Column:
    is_event = col("topic") == EVENT_TOPIC
    return (
        when(is_event, DCHANGE_FEED.name).otherwise(OVERSHOOT_FEED.name).alias("feed")
    )


def stream_quotes_to_dchange(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the full streaming application and return the directional changes it published."""
    data = MarketData(spark, data_dir)
    options = {"scales": data.scales(), "strict": strict}
    messages = _replay_to_messages(application.publish_feeds, data.pricing(), **options)
    return DCHANGE_FEED.contents(messages.where(col("topic") == EVENT_TOPIC))


def stream_quotes_to_overshoot(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run only the first stage and return the trend state changes it published."""
    data = MarketData(spark, data_dir)
    options = {"scales": data.scales(), "strict": strict}
    messages = _replay_to_messages(
        application.publish_states, data.pricing(), **options
    )
    return OVERSHOOT_FEED.contents(messages)


def stream_overshoot_to_dchange(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run only the second stage and return the directional changes it published."""
    states = MarketData(spark, data_dir).overshoot_feed()
    messages = _replay_to_messages(application.publish_flips, states, strict=strict)
    return DCHANGE_FEED.contents(messages)


def stream_stage_relay(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the stages as separate jobs linked only by the state topic, and return both outputs.

    Every message retains the `seq` and `log_time` of its source quote.
    """
    data = MarketData(spark, data_dir)
    replay = ReplaySource(spark)
    # No batch limit, so stage two keeps up. Stage one's batches are already bounded and ordered.
    intermediate = FolderTopics(new_scratch_path(spark, "states"), max_batch_bytes=None)
    Folder(spark, intermediate.root).create()
    sink = FolderTopics(new_scratch_path(spark, "flips"))
    settings = replay.settings(scales=data.scales(), strict=strict)
    first_stage = application.publish_states(spark, settings, intermediate)
    second_stage = application.publish_flips(
        spark, replace(settings, source=intermediate), sink
    )
    states = replay.play(
        data.pricing(), first_stage, min_batches=2, followers=[second_stage]
    )
    messages = DCHANGE_FEED.contents(
        states.union(second_stage.result()), "log_time", "topic"
    )
    return messages.select(
        _feed_name(), "series_key", "seq", "log_time", "direction", "prev_ext"
    )


def stream_broker_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming application over the quote topic backlog and summarize both output topics.

    Uses the Kafka cluster in `spark.tickscale.bootstrapServers`. If that is unset, the stored quote
    log is replayed through file-based topics without a broker. The `transport` column records
    which was used: `kafka` or `folder`.
    """
    data = MarketData(spark, data_dir)
    scales = data.scales()
    if servers := spark.conf.get(BROKER_SETTING, None):
        broker = KafkaTopics(servers)
        job = application.publish_feeds(
            spark, StreamSettings(broker, scales=scales), broker
        )
        job.catch_up()
        messages = job.result()
    else:
        messages = _replay_to_messages(
            application.publish_feeds, data.pricing(), scales=scales
        )
    summary = summarize_messages(messages, ["topic"], count("*").alias("messages"))
    return summary.withColumn("transport", lit("kafka" if servers else "folder"))


def _replay_with_restart(
    quotes: DataFrame, first_scales: Sequence[float], second_scales: Sequence[float]
) -> DataFrame:
    """Stop the application halfway through a log and restart it with the same ID.

    Returns all published messages. `run` identifies the run that wrote each one, by file name.
    """
    spark = quotes.sparkSession
    replay = ReplaySource(spark)
    sink = FolderTopics(new_scratch_path(spark, "output"))
    is_first_half = col("seq") <= sum(get_seq_range(quotes)) // 2

    def run_application(input_df: DataFrame, scales: Sequence[float]) -> DataFrame:
        job = application.publish_feeds(spark, replay.settings(scales=scales), sink)
        messages = replay.play(input_df, job, min_batches=1)
        return messages.withColumn("file", col("_metadata.file_name"))

    first_run_messages = run_application(quotes.where(is_first_half), first_scales)
    first_run_files = materialize(
        first_run_messages.selectExpr("file", "1 AS run").distinct()
    )
    messages = run_application(quotes.where(~is_first_half), second_scales)
    return messages.join(first_run_files, "file", "left").fillna({"run": 2})


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the streaming application, and count each run's messages per feed."""
    data = MarketData(spark, data_dir)
    scales = data.scales()
    messages = _replay_with_restart(data.pricing(), scales, scales).withColumn(
        "feed", _feed_name()
    )
    counts = sql_columns(
        before_stop="count_if(run = 1)", after_restart="count_if(run = 2)"
    )
    return summarize_messages(messages, ["feed"], *counts)


def stream_scales_changed(
    spark: SparkSession,
    data_dir: str,
    *,
    finest_before: float = 0.1,
    largest_after: float = 2.0,
) -> DataFrame:
    """Restart the streaming application with finer scales added and the largest ones removed.

    Retained scales resume, added scales start with no state, and removed scales stop emitting.
    """
    data = MarketData(spark, data_dir)
    scales = data.scales()
    first_scales = [scale for scale in scales if scale >= finest_before]
    second_scales = [scale for scale in scales if scale <= largest_after]
    messages = _replay_with_restart(data.pricing(), first_scales, second_scales)
    return DCHANGE_FEED.contents(messages.where(col("topic") == EVENT_TOPIC), "run")


def history_then_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each series' state from the tick archive, then stream quotes without reseeding."""
    data = MarketData(spark, data_dir)
    scales = data.scales()
    states_path = new_scratch_path(spark, "archive-states")
    latest_states(data.ticks(), scales).write.parquet(states_path)
    make_job = partial(quote_jobs.append_directional_changes, saved_states=states_path)
    return _replay_to_result(make_job, data.pricing(), scales=scales)


def overshoot_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current trend state per series into a table from the quote stream."""
    data = MarketData(spark, data_dir)
    make_job = quote_jobs.maintain_state_table
    return _replay_to_result(
        make_job, data.pricing(), min_batches=3, scales=data.scales()
    )


def dchange_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest directional change per series into a table from the state stream."""
    states = MarketData(spark, data_dir).overshoot_feed()
    return _replay_to_result(feed_jobs.maintain_flip_table, states, min_batches=3)


def stream_quotes_to_archive(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Archive the quote stream as decoded ticks by day, and summarize per instrument and day."""
    quotes = MarketData(spark, data_dir).pricing()
    archive = _replay_to_result(quote_jobs.archive_quotes, quotes, strict=strict)
    aggregations = sql_columns(
        quotes="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
        low_bid="min(bid)",
        high_ask="max(ask)",
    )
    return archive.groupBy("instrument", "quote_day").agg(*aggregations)


def stream_classic_dc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and write classic directional changes from the quote stream."""
    data = MarketData(spark, data_dir)
    make_job = quote_jobs.append_classic_events
    return _replay_to_result(make_job, data.pricing(), scales=data.scales())


def stream_magnitude_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per trend when its magnitude reaches three times its scale."""
    data = MarketData(spark, data_dir)
    make_job = quote_jobs.append_magnitude_alerts
    return _replay_to_result(make_job, data.pricing(), scales=data.scales())


def stream_trend_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote stream into five-minute price bars with reversal counts."""
    data = MarketData(spark, data_dir)
    return _replay_to_result(
        quote_jobs.maintain_bars, data.pricing(), scales=data.scales()
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the quote feed's hourly volume, invalid messages, crossed quotes and latency."""
    quotes = MarketData(spark, data_dir).pricing()
    return _replay_to_result(quote_jobs.monitor_feed_health, quotes)


def stream_trend_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-instrument counts of the scales trending up and down."""
    states = MarketData(spark, data_dir).overshoot_feed()
    return _replay_to_result(feed_jobs.maintain_trend_board, states)


def stream_reversal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reversals per instrument over a one-hour sliding window, as an activity metric."""
    events = MarketData(spark, data_dir).dchange_feed()
    return _replay_to_result(feed_jobs.maintain_reversal_counts, events)


def stream_reversal_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each instrument's reversals into bursts of activity as they arrive."""
    events = MarketData(spark, data_dir).dchange_feed()
    return _replay_to_result(feed_jobs.maintain_reversal_bursts, events)


def stream_reversal_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a signal whenever the next larger scale confirms a reversal within an hour."""
    data = MarketData(spark, data_dir)
    make_job = feed_jobs.append_confirmations
    return _replay_to_result(make_job, data.dchange_feed(), scales=data.scales())
