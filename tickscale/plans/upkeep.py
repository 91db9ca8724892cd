"""Batch queries that build, restore and update stored outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickscale.analytics.state_feed import last_published_states
from tickscale.batch.backfill import backfill
from tickscale.batch.state_log import StateLog
from tickscale.batch.trend_archive import TrendArchive
from tickscale.publishing import summarize_messages
from tickscale.scratch import materialize, new_scratch_path
from tickscale.sources.feeds import OVERSHOOT_FEED, SERIES_KEY_COLUMNS
from tickscale.sources.screening import quarantine_invalid
from tickscale.sources.tables import MarketData, get_seq_range


def backfill_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Backfill both feeds from the full quote log and summarize each daily partition."""
    data = MarketData(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "backfill")
    messages = backfill(data.pricing(), data.scales(), output_path, strict)
    return summarize_messages(
        messages, ["feed", "quote_day"], count("*").alias("messages")
    )


def restore_from_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Restore lost state from the last published states, then catch up on the tick archive.

    Stores the new states and returns the catch-up events; `restored` flags the restored series.
    """
    data = MarketData(spark, data_dir)
    published_states = materialize(last_published_states(data.overshoot_feed()))
    archive = TrendArchive(
        spark, output_dir or new_scratch_path(spark, "trend-archive")
    )
    archive.restore(published_states)
    archive.update(data.ticks(), data.scales(), run=1)
    restored_keys = published_states.selectExpr(*SERIES_KEY_COLUMNS, "true AS restored")
    events = archive.events().drop("run")
    return events.join(restored_keys, list(SERIES_KEY_COLUMNS), "left").fillna(
        {"restored": False}
    )


def incremental_archive_update(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, runs: int = 4
) -> DataFrame:
    """Process the tick archive incrementally over equal `seq` ranges and return all events."""
    data = MarketData(spark, data_dir)
    ticks, scales = data.ticks(), data.scales()
    archive = TrendArchive(
        spark, output_dir or new_scratch_path(spark, "trend-archive")
    )
    min_seq, max_seq = get_seq_range(ticks)
    bounds = [
        min_seq + ((max_seq - min_seq + 1) * run - 1) // runs for run in range(runs + 1)
    ]
    for run in range(1, runs + 1):
        new_ticks = ticks.where(f"seq > {bounds[run - 1]} AND seq <= {bounds[run]}")
        archive.update(new_ticks, scales, run)
    return archive.events()


def state_log_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store the state log by day and prune all but the latest day to each trend's endpoints."""
    output_path = output_dir or new_scratch_path(spark, "state-log")
    validated = OVERSHOOT_FEED.screen(MarketData(spark, data_dir).overshoot_feed())
    log = StateLog(spark, output_path)
    log.store(
        quarantine_invalid(
            validated, OVERSHOOT_FEED.columns, output_path, strict
        ).distinct()
    )
    log.prune()
    return log.read().drop("log_day")
