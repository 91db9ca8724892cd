"""Queries that analyze scales, detectors, data quality and trading performance."""

from pyspark.sql import DataFrame, SparkSession

from tickscale.analytics import (
    detector_checks,
    liquidity,
    scale_choice,
    scaling,
    tick_faults,
    trading,
)
from tickscale.sources.tables import MarketData


def scaling_law_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend count, size and duration statistics per instrument and scale."""
    data = MarketData(spark, data_dir)
    return scaling.leg_statistics(data.ticks(), data.scales())


def scaling_law_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit power laws relating scale to trend count, size and duration for each instrument."""
    return scaling.fit_power_laws(scaling_law_stats(spark, data_dir))


def overshoot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of overshoot size per scale and direction."""
    data = MarketData(spark, data_dir)
    return scaling.overshoot_quantiles(data.ticks(), data.scales())


def volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily volatility from reversal counts per scale, alongside realized volatility."""
    data = MarketData(spark, data_dir)
    return scaling.daily_volatility(data.ticks(), data.scales())


def scale_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracker's reversals over a dense grid of 250 scales to guide scale selection."""
    return scale_choice.sweep_scales(MarketData(spark, data_dir).ticks())


def scale_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a scale for each instrument that yields about five reversals per trading day."""
    return scale_choice.calibrate_scales(MarketData(spark, data_dir).ticks())


def spread_versus_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify scales that are too fine to trade because the spread is as wide as the threshold."""
    data = MarketData(spark, data_dir)
    return scale_choice.wide_spreads(data.ticks(), data.scales())


def spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail spread quantiles in pips per currency pair and hour of day."""
    data = MarketData(spark, data_dir)
    return liquidity.spread_quantiles(data.ticks(), data.currency_pairs())


def depth_at_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order book depth and imbalance at each reversal."""
    data = MarketData(spark, data_dir)
    return liquidity.depth_at_reversals(data.pricing(), data.scales())


def post_reversal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns one minute, ten minutes and one hour after a reversal."""
    data = MarketData(spark, data_dir)
    return trading.returns_after_reversals(data.ticks(), data.scales())


def reversal_trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each series as a trend-following signal, net of the spread."""
    data = MarketData(spark, data_dir)
    return trading.trade_scores(data.ticks(), data.scales())


def coastline_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots of a counter-trend strategy that trades at each intrinsic time event."""
    data = MarketData(spark, data_dir)
    return trading.coastline_lots(data.ticks(), data.scales())


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reversal counts and agreement across the three detectors."""
    data = MarketData(spark, data_dir)
    return detector_checks.compare_detectors(data.ticks(), data.scales())


def stale_trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a price jump left the tracker with a stale trend."""
    data = MarketData(spark, data_dir)
    return detector_checks.stale_episodes(data.ticks(), data.scales())


def event_time_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections to directional changes after reordering late quotes by event time."""
    data = MarketData(spark, data_dir)
    return tick_faults.late_quote_corrections(data.ticks(), data.scales())


def spike_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-tick price spikes and the reversals that coincide with them."""
    data = MarketData(spark, data_dir)
    return tick_faults.price_spikes(data.ticks(), data.scales())


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages and market closures, with the price jump across each gap."""
    data = MarketData(spark, data_dir)
    return tick_faults.quote_gaps(data.ticks(), data.scales())
