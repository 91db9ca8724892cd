"""Queries for analysis across scales, instruments and currencies."""

from pyspark.sql import DataFrame, SparkSession

from tickscale.analytics import cross_market, patterns
from tickscale.sources.tables import MarketData


def scale_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in an instrument's pattern (its trend directions across all scales)."""
    data = MarketData(spark, data_dir)
    return patterns.scale_patterns(data.ticks(), data.scales())


def pattern_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between trend patterns."""
    data = MarketData(spark, data_dir)
    return patterns.pattern_transitions(data.ticks(), data.scales())


def pattern_surprise_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily surprisal of each instrument's pattern transitions, a stress indicator."""
    data = MarketData(spark, data_dir)
    return patterns.daily_surprise(data.ticks(), data.scales())


def pattern_long_run_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stationary distribution of the estimated Markov chain of patterns."""
    data = MarketData(spark, data_dir)
    return patterns.stationary_distribution(data.ticks(), data.scales())


def distinct_patterns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct pattern counts across the market."""
    data = MarketData(spark, data_dir)
    return patterns.approx_distinct_patterns(data.ticks(), data.scales())


def co_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currency pairs that reverse within one minute after another pair, per scale."""
    data = MarketData(spark, data_dir)
    return cross_market.co_reversals(data.ticks(), data.currency_pairs(), data.scales())


def currency_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each currency's daily strength by how many of its pairs trend in its favour."""
    data = MarketData(spark, data_dir)
    return cross_market.currency_breadth(
        data.ticks(), data.currency_pairs(), data.scales()
    )


def cross_rate_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reversals in unquoted cross rates derived from two pairs with a common base."""
    data = MarketData(spark, data_dir)
    return cross_market.cross_rate_reversals(
        data.ticks(), data.currency_pairs(), data.scales()
    )


def frequent_turning_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find support and resistance: the price bands where each currency pair reverses most often."""
    data = MarketData(spark, data_dir)
    return cross_market.frequent_turning_levels(
        data.ticks(), data.currency_pairs(), data.scales()
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments whose hourly trends mostly agree, indicating concentration risk."""
    return cross_market.comovement_groups(MarketData(spark, data_dir).ticks())
