"""Queries over the stored logs of published states and directional changes."""

from pyspark.sql import DataFrame, SparkSession

from tickscale.analytics import event_feed, state_feed
from tickscale.scratch import new_scratch_path
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED
from tickscale.sources.screening import quarantine_invalid
from tickscale.sources.stored import replace_output
from tickscale.sources.tables import MarketData


def dchange_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each published state with the latest directional change as of that message."""
    return state_feed.states_with_latest_flip(
        MarketData(spark, data_dir).overshoot_feed()
    )


def overshoot_feed_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild directional changes in batch from the stored state log."""
    return state_feed.direction_flips(MarketData(spark, data_dir).overshoot_feed())


def overshoot_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the state log for missing, unchanged and inconsistent messages per series."""
    return state_feed.audit_states(MarketData(spark, data_dir).overshoot_feed())


def overshoot_feed_conflate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the state feed to one message per series per 250 ms."""
    return state_feed.conflate_states(MarketData(spark, data_dir).overshoot_feed())


def trend_snapshots_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the trend table at the start of each hour."""
    return state_feed.hourly_snapshots(MarketData(spark, data_dir).overshoot_feed())


def dchange_latest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the event log into a table of the latest directional change per series."""
    latest_df = event_feed.latest_events(MarketData(spark, data_dir).dchange_feed())
    return replace_output(
        latest_df, output_dir or new_scratch_path(spark, "events"), "latest"
    )


def dchange_feed_repair(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the event log partitioned by status; `status=kept` is the clean, alternating log."""
    events = event_feed.repair_events(MarketData(spark, data_dir).dchange_feed())
    path = output_dir or new_scratch_path(spark, "events")
    return replace_output(events, path, "repaired", "status")


def feed_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reconcile the event log against the state log to find missing or spurious events."""
    data = MarketData(spark, data_dir)
    path = output_dir or new_scratch_path(spark, "quarantine")
    logs = {
        OVERSHOOT_FEED: data.paired_overshoot_feed(),
        DCHANGE_FEED: data.paired_dchange_feed(),
    }
    states, events = (
        quarantine_invalid(
            feed.screen(log), feed.columns, f"{path}/{feed.name}", strict
        )
        for feed, log in logs.items()
    )
    return state_feed.reconcile(states, events)


def reversal_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many finer scales already matched each reversal's direction, and since when."""
    return event_feed.reversal_cascades(MarketData(spark, data_dir).dchange_feed())


def coastline_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily coastline (price path length) per instrument and scale."""
    return event_feed.daily_coastline(MarketData(spark, data_dir).dchange_feed())


def reversal_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reversals by hour of week and scale."""
    return event_feed.weekly_seasonality(MarketData(spark, data_dir).dchange_feed())
