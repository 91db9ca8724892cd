"""Queries that run the detectors over the tick archive."""

from pyspark.sql import DataFrame, SparkSession

from tickscale.analytics import classic, magnitude, tracking
from tickscale.batch import backfill
from tickscale.sources.tables import MarketData


def overshoot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's trend and extrema, with one state per tick and scale."""
    data = MarketData(spark, data_dir)
    return tracking.trend_states(data.ticks(), data.scales())


def overshoot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend state history with consecutive duplicates removed."""
    data = MarketData(spark, data_dir)
    return tracking.changed_states(data.ticks(), data.scales())


def overshoot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trend state per instrument and scale."""
    data = MarketData(spark, data_dir)
    return tracking.latest_states(data.ticks(), data.scales())


def dchange_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect directional changes per instrument and scale."""
    data = MarketData(spark, data_dir)
    return tracking.directional_changes(data.ticks(), data.scales())


def overshoots_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize historical trend state changes as keyed JSON messages to backfill a topic."""
    data = MarketData(spark, data_dir)
    return backfill.archived_state_messages(data.ticks(), data.scales())


def dchange_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize historical directional changes as keyed JSON messages to backfill a topic."""
    data = MarketData(spark, data_dir)
    return backfill.archived_event_messages(data.ticks(), data.scales())


def scaled_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price move and retracement at each tick, in multiples of each scale."""
    data = MarketData(spark, data_dir)
    return tracking.scaled_moves(data.ticks(), data.scales())


def classic_dc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classic directional-change detector's state per tick and scale."""
    data = MarketData(spark, data_dir)
    return classic.classic_states(data.ticks(), data.scales())


def classic_dc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classic directional changes, each with the turning point it confirms."""
    data = MarketData(spark, data_dir)
    return classic.classic_events(data.ticks(), data.scales())


def classic_trend_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trends, each split into its directional-change and overshoot phases."""
    data = MarketData(spark, data_dir)
    return classic.trend_legs(data.ticks(), data.scales())


def intrinsic_time_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample prices in intrinsic time: at each reversal and each further move of one scale."""
    data = MarketData(spark, data_dir)
    return classic.intrinsic_events(data.ticks(), data.scales())


def overshoot_magnitude_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trend's maximum scaled move and current retracement per tick."""
    data = MarketData(spark, data_dir)
    return magnitude.magnitude_states(data.ticks(), data.scales())


def largest_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest trends per scale, measured in multiples of the scale."""
    data = MarketData(spark, data_dir)
    return magnitude.largest_trends(data.ticks(), data.scales())
